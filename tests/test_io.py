"""Sources and sinks: CSV and JSON files, catalog discovery, bulk loads, footprints."""

import datetime as dt
import decimal
import os
import tempfile

from pyspark.sql import types as T

from stratus.plans.people import load_people_exports
from stratus.schemas import TABLES
from stratus.sources import catalog, files, footprint

# Made-up names for the test, chosen to need quoting or to carry non-ASCII letters.
ROWS = [("O'HARA, \"JR\"", "ZOË ÅSTRÖM", dt.datetime(2024, 1, 2, 3, 4, 5, 123456), decimal.Decimal("1.50")),
        ("", None, dt.datetime(2025, 12, 31, 23, 59, 59), decimal.Decimal("-0.10")),
        ("line\nbreak", "plain", None, None)]
SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()),
                       T.StructField("t", T.TimestampNTZType()),
                       T.StructField("m", T.DecimalType(18, 2))])


def test_csv_round_trip_keeps_nulls_quotes_and_letters(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="stratus-csv-"), "out")
    df = spark.createDataFrame(ROWS, SCHEMA)
    files.csv_export(df.orderBy("m"), path)
    back = files.csv_scan(spark, path, SCHEMA, multiLine="true")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_json_scan_keeps_malformed_input(spark):
    folder = tempfile.mkdtemp(prefix="stratus-json-")
    with open(os.path.join(folder, "good.json"), "w", encoding="utf-8") as fh:
        fh.write('[{"id": 1, "name": "A"}, {"id": 2, "name": "B"}]')
    with open(os.path.join(folder, "bad.json"), "w", encoding="utf-8") as fh:
        fh.write('{"id": 3, "name": ')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    rows = files.json_scan(spark, folder, schema).collect()
    assert sorted(r.id for r in rows if r.id is not None) == [1, 2]
    assert any(r[files.CORRUPT] is not None for r in rows)


def test_catalog_discovery_and_bulk_load(spark):
    base = tempfile.mkdtemp(prefix="stratus-cat-")
    schema = T.StructType([T.StructField("x", T.LongType())])
    for name, n in (("alpha", 3), ("beta", 5)):
        catalog.bulk_load(spark.range(n).withColumnRenamed("id", "x"), f"{base}/{name}.parquet",
                          mode="overwrite")
    catalog.ensure_tables(spark, "stratus_cat_test", {"alpha": schema, "beta": schema}, base,
                          location=f"{base}/db")
    counts = {r.table_name: r.rows
              for r in catalog.table_row_counts(catalog.load_database(spark, "stratus_cat_test")).collect()}
    assert counts == {"alpha": 3, "beta": 5}
    catalog.bulk_load(spark.range(2).withColumnRenamed("id", "x"), f"{base}/beta.parquet")
    spark.catalog.refreshTable("stratus_cat_test.beta")
    assert catalog.load_database(spark, "stratus_cat_test")["beta"].count() == 7


def test_table_footprint_orders_by_bytes(spark):
    base = tempfile.mkdtemp(prefix="stratus-size-")
    spark.range(10).write.parquet(f"{base}/small")
    spark.range(200000).selectExpr("id", "uuid() AS u").write.parquet(f"{base}/big")
    rows = footprint.table_footprint(spark, {"small": f"{base}/small", "big": f"{base}/big"}).collect()
    assert [r.table_name for r in rows] == ["big", "small"]
    assert rows[0].rows == 200000 and rows[1].rows == 10
    on_disk = sum(os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(f"{base}/big")
                  for f in fs if f.endswith(".parquet"))
    assert rows[0].bytes == on_disk and rows[0].readable_size.endswith("MiB")


def test_footprint_counts_files_without_rows(spark):
    path = f"{tempfile.mkdtemp(prefix='stratus-size-')}/empty"
    spark.range(0).coalesce(1).write.parquet(path)
    row = footprint.table_footprint(spark, {"empty": path}).first()
    assert row.rows == 0
    assert row.bytes == sum(os.path.getsize(f"{path}/{f}") for f in os.listdir(path) if f.endswith(".parquet")) > 0


def test_keyed_json_files_and_invalid_ones(spark):
    """Made-up files, two of them deliberately no JSON object."""
    folder = tempfile.mkdtemp(prefix="stratus-keyed-")
    texts = {"a.json": '{"User1": {"name": "Zoë \\"Z\\" O\'Hara", "age": 30},\n "x.y": {"age": null, "name": "Bo"}}', "b.json": "{}",
             "c.json": '{"User3": {"name": 5, "age": "6"}, "User4": 7}', "d.json": '{"User5": {"name"', "e.json": "[]"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write(text)
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())])
    records, invalid = files.keyed_json_scan(spark, folder, schema)
    assert sorted(map(tuple, records.collect())) == [
        ("a.json", "User1", 'Zoë "Z" O\'Hara', 30), ("a.json", "x.y", "Bo", None),
        ("c.json", "User3", None, None), ("c.json", "User4", None, None)]
    assert sorted(r.file_name for r in invalid.collect()) == ["d.json", "e.json"]


def test_codec_footprint_stores_the_same_rows_under_each_codec(spark):
    base = tempfile.mkdtemp(prefix="stratus-codec-")
    df = spark.range(50_000).selectExpr("id", "id % 10 AS digit").coalesce(1)
    rows = {(r.codec, r.writer_version): r for r in footprint.codec_footprint(df, base).collect()}
    assert set(rows) == set(footprint.CODECS)
    for (codec, version), row in rows.items():
        folder = f"{base}/{codec}-{version}"
        assert row.rows == 50_000 and spark.read.parquet(folder).exceptAll(df).count() == 0
        assert row.bytes == sum(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder) if f.endswith(".parquet"))
    assert rows["zstd", "v1"].bytes < rows["uncompressed", "v1"].bytes


def test_two_exports_are_loaded_value_by_value(spark):
    """Made-up people whose values need quoting or look like numbers."""
    names = ["0012", "12e5", "", None, " a ", 'q"q', "b\\", "x,y", "l\nm", "r\r\ns", "Zoë", '"', "#n", "\\N", "null"]
    rows = [(k, name, name, "L", None, name, "+1", dt.date(2000, 1, k + 1), name, k / 3) for k, name in enumerate(names)]
    people = spark.createDataFrame(rows, TABLES["people"])
    base = tempfile.mkdtemp(prefix="stratus-people-")
    for name, part in (("first", people.where("person_id < 7")), ("later", people.where("person_id >= 7"))):
        files.csv_export(part, f"{base}/{name}")
    for _ in range(2):
        got = load_people_exports(spark, f"{base}/first", f"{base}/later")
        assert sorted(map(tuple, got.collect())) == rows
