"""Golden cases for the column expressions and small operators."""

import datetime as dt

from pyspark.sql import functions as F

from stratus.functions import (age_years, email_is_well_shaped, full_name, local_wall_clock,
                               map_lookup, readable_size, temperature_celsius, utc_instant)
from stratus.operators.rentals import rentals_overlapping, word_count


def test_observation_times_and_kelvin(spark):
    df = spark.createDataFrame([(1661870592, 7200, 298.48, "standard")],
                               "dt long, tz int, temp double, units string")
    row = df.select(utc_instant("dt").alias("u"), local_wall_clock("dt", "tz").alias("l"),
                    temperature_celsius("temp", "units").alias("c")).first()
    assert row["u"] == dt.datetime(2022, 8, 30, 14, 43, 12)
    assert row["l"] == dt.datetime(2022, 8, 30, 16, 43, 12)
    assert abs(row["c"] - 25.33) < 1e-9


def test_local_wall_clock_ignores_session_zone(spark):
    df = spark.createDataFrame([(1661870592, -18000)], "dt long, tz int")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = df.select(local_wall_clock("dt", "tz").alias("l")).first()["l"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2022, 8, 30, 9, 43, 12)


def test_age_years_leap_day_and_bounds(spark):
    rows = [(dt.date(2004, 2, 29), dt.date(2025, 2, 28), 20),
            (dt.date(2004, 2, 29), dt.date(2025, 3, 1), 21),
            (dt.date(1974, 1, 1), dt.date(2025, 1, 1), 51),
            (dt.date(1975, 1, 2), dt.date(2025, 1, 1), 49),
            (None, dt.date(2025, 1, 1), None)]
    df = spark.createDataFrame(rows, "dob date, as_of date, want int")
    for r in df.select(age_years("dob", "as_of").alias("a"), "want").collect():
        assert r["a"] == r["want"]


def test_full_name_null_when_either_part_is_null(spark):
    df = spark.createDataFrame([("ANA", "LI"), ("ANA", None), (None, "LI")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["ANA LI", None, None]


def test_map_lookup(spark):
    rows = ['"theme"=>"dark", "language"=>"en"', '"language"=>"en"', None,
            '"xtheme"=>"no", "theme"=>""', '"theme"=>"a", "theme"=>"b"']
    df = spark.createDataFrame([(r,) for r in rows], "p string")
    got = [r[0] for r in df.select(map_lookup("p", "theme")).collect()]
    assert got == ["dark", None, None, "", "a"]


def test_email_shape(spark):
    # made-up addresses for the test
    rows = [("a@b.c", True), (" a@b.c", False), ("a at b.c", False), ("a@b", False),
            ("a@b.c ", False), ("x.y@mail.example", True)]
    df = spark.createDataFrame(rows, "e string, ok boolean")
    for r in df.select(email_is_well_shaped("e").alias("got"), "ok").collect():
        assert r["got"] == r["ok"]


def test_readable_size(spark):
    rows = [(0, "0 B"), (512, "512 B"), (1536, "1.50 KiB"), (1023, "1023 B"),
            (1024 ** 2 * 5, "5.00 MiB"), (1024 ** 3 + 1, "1.00 GiB"), (1024 ** 4 * 2, "2.00 TiB")]
    df = spark.createDataFrame(rows, "b long, want string")
    for r in df.select(readable_size("b").alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_half_open_overlap(spark):
    d = dt.datetime
    rows = [(1, d(2025, 8, 20), d(2025, 8, 25)), (2, d(2025, 8, 22), d(2025, 8, 23)),
            (3, d(2025, 9, 1), d(2025, 9, 5)), (4, d(2025, 8, 24), None),
            (5, d(2025, 8, 23), d(2025, 8, 22)), (6, d(2025, 8, 24), d(2025, 8, 26))]
    df = spark.createDataFrame(rows, "rental_id long, rental_date timestamp_ntz, return_date timestamp_ntz")
    got = {r[0] for r in rentals_overlapping(df, d(2025, 8, 23), d(2025, 8, 24)).collect()}
    assert got == {1}


def test_word_count_keeps_case_and_empty_tokens(spark):
    df = spark.createDataFrame([("The cat saw the dog. It ran  far.",), (None,)], "d string")
    got = {r["word"]: r["occurrences"] for r in word_count(df, "d").collect()}
    assert got == {"The": 1, "the": 1, "cat": 1, "saw": 1, "dog": 1, "It": 1, "ran": 1, "": 1,
                   "far": 1}


def test_payload_flattening_edge_cases(spark):
    from stratus.operators.weather import flatten_observations
    good = ('{"weather": [{"description": "moderate rain"}], "main": {"temp": 298.48, '
            '"humidity": 64}, "sys": {"country": "IT"}, "dt": 1661870592, "timezone": 7200}')
    empty_list = good.replace('[{"description": "moderate rain"}]', "[]")
    rows = [(1, "standard", 200, good), (2, "standard", 200, empty_list),
            (3, "metric", 200, good[:40]), (4, "metric", None, None), (5, "metric", 500, good)]
    polls = spark.createDataFrame(
        [(i, "X", 1.0, 2.0, u, dt.datetime(2025, 1, 1), s, p) for i, u, s, p in rows],
        "poll_id long, city string, requested_lat double, requested_lon double, units string, "
        "requested_at timestamp, status int, payload string").withColumn("city_id", F.lit(1))
    got = {r["poll_id"]: r for r in flatten_observations(polls).collect()}
    assert not got[1]["rejected"] and abs(got[1]["temp"] - 25.33) < 1e-9
    assert got[1]["weather_desc"] == "moderate rain" and got[1]["humidity"] == 64
    assert got[2]["rejected"] and got[2]["weather_desc"] is None
    assert got[3]["rejected"] and got[3]["temp"] is None
    assert got[4]["rejected"] and got[5]["rejected"] and got[5]["temp"] is not None


def test_generic_predicates(spark):
    from stratus.operators.predicates import json_entries, json_key_filter, project_fields
    from stratus.operators.predicates import range_overlap
    from pyspark.sql import types as T
    specs = spark.createDataFrame(
        [("Laptop", '{"ram": "16GB", "cpu": "i7"}'), ("Phone", '{"cpu": "a1"}'),
         ("Box", '{"ram": null}'), ("Bad", "{oops")], "name string, specs string")
    got = {r.name: r.value for r in json_key_filter(specs, "specs", "ram").collect()}
    assert got == {"Laptop": '"16GB"', "Box": None}
    people = spark.createDataFrame([('{"a": {"name": "Ann", "age": 30}, "b": {"name": "Bo"}}',)], "doc string")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())])
    rows = {r.key: (r.entry.name, r.entry.age) for r in json_entries(people, "doc", schema).collect()}
    assert rows == {"a": ("Ann", 30), "b": ("Bo", None)}
    users = spark.createDataFrame([(1, "Ann", "a@x.io", "2024")], "id long, name string, email string, last_update string")
    assert project_fields(users, ["id", "name", "email", "last_update"], ["last_update"],
                          {"name": "full_name"}).columns == ["id", "full_name", "email"]
    d = dt.date
    stays = spark.createDataFrame([(d(2025, 8, 20), d(2025, 8, 25)), (d(2025, 8, 22), d(2025, 8, 23)),
                                   (d(2025, 9, 1), d(2025, 9, 5))], "lo date, hi date")
    hits = stays.where(range_overlap("lo", "hi", d(2025, 8, 23), d(2025, 8, 24))).collect()
    assert [(r.lo, r.hi) for r in hits] == [(d(2025, 8, 20), d(2025, 8, 25))]


def test_age_band_boundaries(spark):
    from stratus.operators.people import age_band
    df = spark.createDataFrame([(17,), (18,), (60,), (61,), (None,)], "age int")
    assert [r[0] for r in df.select(age_band("age")).collect()] == [
        "Child", "Adult", "Adult", "Senior", "Unknown"]


def test_day_night_boundaries(spark):
    from stratus.operators.weather import day_night_average
    rows = [("X", dt.datetime(2025, 1, 1, h, m), float(h)) for h, m in ((5, 59), (6, 0), (17, 59), (18, 0))]
    df = spark.createDataFrame(rows, "city string, local_timestamp timestamp_ntz, temp double")
    got = {r.period: (r.avg_temp, r.readings) for r in day_night_average(df).collect()}
    assert got == {"Day": (11.5, 2), "Night": (11.5, 2)}


def test_json_is_one_object_with_fields_of_their_own_type(spark):
    """Made-up texts, most of them deliberately no valid JSON object."""
    from pyspark.sql import types as T
    from stratus.functions.json import json_object, utf8_text, with_parsed_json
    bad = ['{"a":1} {"a":2}', '{"a":1}}', "{'a':1}", '{"a":NaN}', '{"a":1},{"b":2}', '{"a":1}],[{}', "[]", "", "1", "null",
           '{"a":01}', '{"a":tru}', '{"a":1}/* x */', '{"a":', None, '"{}"', "\x0b{}"]
    good = ['{"a":1}', " \n{}\t", '{"a":[1,{"b":"]"}]}', '{"a":null}']
    rows = spark.createDataFrame([(t, t in good) for t in bad + good], "t string, good boolean")
    assert rows.where(json_object("t").isNotNull() != F.col("good")).collect() == []
    raw = spark.createDataFrame([(b'{"a":"\xff"}',), ('{"a":"é"}'.encode(),)], "v binary")
    assert [r[0] for r in raw.select(json_object(utf8_text("v")).isNull()).collect()] == [True, False]

    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("whole", T.IntegerType()),
                           T.StructField("number", T.DoubleType()), T.StructField("flag", T.BooleanType()),
                           T.StructField("inner", T.StructType([T.StructField("x", T.LongType())])),
                           T.StructField("list", T.ArrayType(T.StructType([T.StructField("y", T.StringType())])))])
    docs = ['{"text":"5","whole":5,"number":5,"flag":true,"inner":{"x":1},"list":[{"y":"a"},{"y":1}]}',
            '{"text":5,"whole":"5","number":"5","flag":1,"inner":[1],"list":{"y":"a"}}',
            '{"text":{"a":1},"whole":5.5,"number":-1.5e2,"flag":null}']
    parsed = with_parsed_json(spark.createDataFrame([(d,) for d in docs], "t string"), "t", schema, "p")
    assert [r.p.asDict(recursive=True) for r in parsed.collect()] == [
        {"text": "5", "whole": 5, "number": 5.0, "flag": True, "inner": {"x": 1}, "list": [{"y": "a"}, {"y": None}]},
        {"text": None, "whole": None, "number": None, "flag": None, "inner": {"x": None}, "list": None},
        {"text": None, "whole": None, "number": -150.0, "flag": None, "inner": {"x": None}, "list": None}]
