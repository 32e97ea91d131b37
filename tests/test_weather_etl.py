"""Properties of the batch weather job: re-runs change nothing, increments equal a full run."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stratus.functions.json import with_parsed_json
from stratus.operators import weather as w
from stratus.plans import etl
from stratus.plans.etl import WeatherStore, run_weather_etl
from stratus.schemas import WEATHER_EVENT
from stratus.sources.files import write_partitioned
from stratus.sources.tables import read_table

CUTOFF = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def _files(folder):
    out = {}
    for base, _, names in os.walk(folder):
        for n in names:
            if not n.startswith(".") and not n.startswith("_"):
                p = os.path.join(base, n)
                out[p] = os.path.getmtime(p)
    return out


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_changes_no_stored_table(spark, root):
    polls = read_table(spark, root, "weather_polls")
    store = WeatherStore(tempfile.mkdtemp(prefix="stratus-etl-"))
    first = {k: _rows(v) for k, v in run_weather_etl(spark, polls, store).items()}
    before = _files(store.root)
    replay = polls.where(F.col("requested_at") < F.lit(CUTOFF))
    second = {k: _rows(v) for k, v in run_weather_etl(spark, replay, store).items()}
    after = _files(store.root)
    assert first == second
    assert before == after


def test_incremental_equals_full_recompute(spark, root):
    polls = read_table(spark, root, "weather_polls")
    store = WeatherStore(tempfile.mkdtemp(prefix="stratus-etl-inc-"))
    run_weather_etl(spark, polls.where(F.col("requested_at") < F.lit(CUTOFF)), store)
    tables = run_weather_etl(spark, polls.where(F.col("requested_at") >= F.lit(CUTOFF)), store)
    full = w.daily_rollup(w.readings(polls))
    got, want = _rows(tables["daily"].select(*full.columns)), _rows(full)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:2] == b[:2] and a[5] == b[5]
        assert all(abs(x - y) < 1e-9 for x, y in zip(a[2:5], b[2:5]))
    readings = _rows(tables["readings"])
    assert readings == _rows(w.readings(polls).select(*tables["readings"].columns))


def test_result_does_not_depend_on_partitioning(spark, root):
    polls = read_table(spark, root, "weather_polls")
    a = _rows(w.readings(polls))
    b = _rows(w.readings(polls.repartition(17, "poll_id")))
    assert a == b


def test_incremental_run_rewrites_only_touched_days(spark, root):
    polls = read_table(spark, root, "weather_polls")
    store = WeatherStore(tempfile.mkdtemp(prefix="stratus-etl-days-"))
    first = run_weather_etl(spark, polls.where(F.col("requested_at") < F.lit(CUTOFF)), store)
    before_keys = {(r.city, r.utc_timestamp, r.local_timestamp) for r in first["readings"].collect()}
    before = _files(store.daily)
    second = run_weather_etl(spark, polls.where(F.col("requested_at") >= F.lit(CUTOFF)), store)
    added = [r for r in second["readings"].collect()
             if (r.city, r.utc_timestamp, r.local_timestamp) not in before_keys]
    touched = {f"date={r.local_timestamp.date().isoformat()}" for r in added}
    after = _files(store.daily)
    untouched_before = {p: t for p, t in before.items() if p.split("/")[-2] not in touched}
    untouched_after = {p: t for p, t in after.items() if p.split("/")[-2] not in touched}
    assert untouched_before and untouched_before == untouched_after


def _rounded(table):
    return sorted(str([round(v, 9) if isinstance(v, float) else v for v in row]) for row in table.collect())


@pytest.mark.parametrize("step", ["write_partitioned", "_refresh_daily", "_upsert_cities"])
def test_a_run_that_broke_off_is_made_up_for(spark, root, tmp_path, monkeypatch, step):
    polls = read_table(spark, root, "weather_polls")
    whole = etl.run_weather_etl(spark, polls, etl.WeatherStore(f"{tmp_path}/whole"))
    store = etl.WeatherStore(f"{tmp_path}/broken")
    with monkeypatch.context() as patch:
        def fail(*args, **options):
            raise RuntimeError("lost")
        patch.setattr(etl, step, fail)
        with pytest.raises(RuntimeError):
            etl.run_weather_etl(spark, polls, store)
    again = etl.run_weather_etl(spark, polls, store)
    for name, table in whole.items():
        assert _rounded(again[name]) == _rounded(table)


def test_one_bad_field_leaves_the_others(spark):
    # made-up messages, each with one field of another type or text cut short
    rows = [('{"city": "A", "humidity": 50.5, "temp": 1.5}',), ('{"city": "B", "humidity": 50, "temp": "x"}',),
            ('{"city": "C", "temp": 1.5} tail',), ('{"city": "D", "te',)]
    parsed = with_parsed_json(spark.createDataFrame(rows, "v string"), "v", WEATHER_EVENT, "p")
    got = [(r.city, r.humidity, r.temp) for r in parsed.select("p.*").collect()]
    assert got == [("A", None, 1.5), ("B", 50, None), (None, None, None), (None, None, None)]


def test_hourly_series_fills_short_gaps(spark):
    rows = spark.sql("""select city, timestamp_seconds(h * 3600 + 59) utc_timestamp, temp, 50 humidity
                        from values ('A', 0, 1.0), ('A', 0, 3.0), ('A', 2, 5.0), ('A', 12, 7.0), ('B', 1, 9.0)
                        as t(city, h, temp)""")
    found = w.hourly_series(rows).selectExpr("city", "unix_timestamp(hour) div 3600", "temp", "readings").collect()
    assert sorted(map(tuple, found)) == [
        ("A", 0, 2.0, 2), ("A", 1, 2.0, 0), ("A", 2, 5.0, 1), *(("A", h, 5.0, 0) for h in range(3, 9)),
        ("A", 12, 7.0, 1), ("B", 1, 9.0, 1)]


def test_rows_of_one_partition_value_are_written_by_several_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_partitioned(spark.range(20_000).selectExpr("id", "'2025-03' month"), str(tmp_path / "t"), "month")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "t" / "month=2025-03").glob("*.parquet"))) > 1


def test_city_means_do_not_depend_on_the_order_of_days(spark):
    """Made-up days whose mean, 22.505, lies halfway between two results."""
    import random

    from stratus.operators.weather import city_means
    rng = random.Random(3)
    days = [22.5 + k / 100 for k in (-731, 731, -412, 413, -255, 255, 118, -118, 907, -906, 64, -64, 333, -333, 21, -21, 580, -573)]
    days = [round(day, 2) for day in days]
    assert round(sum(round(day * 100) for day in days)) == 18 * 2250 + 9
    rows = [(f"c{city}", day, day, 1) for city in range(60) for day in rng.sample(days, len(days))]
    table = spark.createDataFrame(rows, "city string, Avg_temperature double, Avg_Humidity double, Hourly_count int")
    assert {(r.global_avg_temp, r.global_avg_humidity) for r in city_means(table.coalesce(1)).collect()} == {(22.51, 22.51)}
