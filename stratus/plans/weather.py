"""Batch weather jobs over a folder of stored tables (``weather_polls``, ``city_list``).

Each job takes (spark, root) and returns a DataFrame; jobs that maintain stored
tables write them under a fresh run folder inside the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.json import json_object, typed
from stratus.operators import maintenance as m
from stratus.operators import stats
from stratus.operators import weather as w
from stratus.operators.fetch_report import fetch_errors_by_city as _fetch_errors
from stratus.operators.fetch_report import run_summary
from stratus.operators.predicates import json_key_filter
from stratus.plans.etl import (store_cities, stored_city, CITY_COLUMNS, CITY_MEASURES, WeatherStore, rejection_reason,
                               run_weather_etl)
from stratus.session import run_dir, prepare_session
from stratus.sources.tables import read_table

UTC = dt.timezone.utc
CUTOFF = dt.datetime(2025, 5, 1, tzinfo=UTC)
RUN_TIME = dt.datetime(2025, 6, 1, tzinfo=UTC)
SERIES_CITY = "Varunagar"


def _polls(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, "weather_polls")


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return w.readings(_polls(spark, root))


def weather_readings(spark: SparkSession, root: str) -> DataFrame:
    """Successful payloads as typed readings, first reading per (city, utc, local time) kept."""
    return _readings(spark, root)


def flatten_weather_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every poll with its parsed reading fields and a ``rejected`` flag."""
    return w.flatten_observations(_polls(spark, root)).select(
        "poll_id", "city", "temp", "humidity", "weather_desc", "country", "dt",
        "timezone_offset", "utc_timestamp", "local_timestamp", "rejected")


def rejected_polls(spark: SparkSession, root: str) -> DataFrame:
    """Polls that give no reading, with the reason: no response, HTTP status or missing field."""
    flat = w.flatten_observations(_polls(spark, root))
    return (flat.where(F.col("rejected"))
            .select("poll_id", "city", "status", rejection_reason(flat).alias("reason")))


def daily_weather_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per city and local day: high, low, mean humidity and country."""
    return w.daily_rollup(_readings(spark, root))


def weather_batch_etl(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole batch job into a new warehouse and return its stored city table."""
    store = WeatherStore(run_dir(spark, "weather-etl"))
    return run_weather_etl(spark, _polls(spark, root), store)["city"]


def daily_weather_rerun(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily table after running the whole job twice; the second run changes nothing."""
    polls, store = _polls(spark, root), WeatherStore(run_dir(spark, "weather-rerun"))
    run_weather_etl(spark, polls, store)
    return run_weather_etl(spark, polls, store)["daily"]


def _city_table(readings_df: DataFrame) -> DataFrame:
    return w.city_rollup(w.daily_rollup(readings_df)).select(*CITY_COLUMNS)


def city_weather_upsert(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Upsert freshly computed city averages into a city table stored from earlier polls.

    Known cities take the new averages (even NULLs) but keep their stored country;
    new cities are inserted; the merged table replaces the stored one.
    """
    polls = _polls(spark, root)
    store = WeatherStore(run_dir(spark, "city-upsert"))
    stored = run_weather_etl(spark, polls.where(F.col("requested_at") < F.lit(cutoff)), store)["city"]
    incoming = _city_table(w.readings(polls))
    merged = m.upsert(stored, incoming, ["city"], CITY_MEASURES).checkpoint()
    store_cities(spark, store, merged)
    return stored_city(spark, store)


def city_weather_replace(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF,
                         run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Replace whole city rows with freshly computed ones, stamped with the run time."""
    polls = _polls(spark, root)
    path = run_dir(spark, "city-replace")
    stored = (_city_table(w.readings(polls.where(F.col("requested_at") < F.lit(cutoff))))
              .withColumn("last_updated", F.lit(cutoff)))
    stored.write.parquet(path)
    incoming = _city_table(w.readings(polls)).withColumn("last_updated", F.lit(run_time))
    replaced = run_dir(spark, "city-replaced")  # the old table stays whole until the new one is
    m.insert_replace(spark.read.parquet(path), incoming, ["city"]).write.parquet(replaced)
    return spark.read.parquet(replaced)


def daily_weather_incremental(spark: SparkSession, root: str,
                              cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Store the daily table from polls before ``cutoff``, then refresh it with the rest.

    The second run recomputes only the (city, date) keys its new readings touch.
    """
    polls = _polls(spark, root)
    store = WeatherStore(run_dir(spark, "daily-incremental"))
    run_weather_etl(spark, polls.where(F.col("requested_at") < F.lit(cutoff)), store)
    return run_weather_etl(spark, polls.where(F.col("requested_at") >= F.lit(cutoff)), store)["daily"]


def weather_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row describing a run over all polls: fetch outcome, rows per stage, status."""
    flat = w.flatten_observations(_polls(spark, root)).checkpoint()
    readings_df = w.readings_from_flat(flat).checkpoint()
    daily = w.daily_rollup(readings_df)
    return run_summary(flat, readings_df, daily, w.city_rollup(daily))


def fetch_errors_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Failed API calls per city and status with the latest error text."""
    return _fetch_errors(_polls(spark, root))


def daily_means_utc(spark: SparkSession, root: str) -> DataFrame:
    """Per city and UTC day: rounded mean temperature and humidity, reading count."""
    return w.daily_means(_readings(spark, root))


SPLIT_DAY = dt.date(2025, 4, 15)


def build_lakehouse(spark: SparkSession, root: str, split_day: dt.date = SPLIT_DAY) -> str:
    """Write daily means before ``split_day`` as version 0 and the rest as version 1."""
    daily = w.daily_means(_readings(spark, root)).checkpoint()
    path = run_dir(spark, "lakehouse") + "/daily"
    m.append_version(spark, daily.where(F.col("day") < F.lit(split_day)), path, mode="create")
    m.append_version(spark, daily.where(F.col("day") >= F.lit(split_day)), path)
    return path


def lakehouse_daily_versions(spark: SparkSession, root: str) -> DataFrame:
    """The versioned daily table with its version column."""
    return m.read_version(spark, build_lakehouse(spark, root), keep_version=True)


def read_version(spark: SparkSession, root: str, version: int = 0) -> DataFrame:
    """Time travel: the versioned daily table as of ``version``."""
    return m.read_version(spark, build_lakehouse(spark, root), version)


def version_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls, min and max per column of each version, like commit statistics."""
    table = m.read_version(spark, build_lakehouse(spark, root), keep_version=True)
    return m.version_stats(table, ["city", "day", "Avg_temperature", "Avg_Humidity",
                                   "Hourly_count"])


def city_means(spark: SparkSession, root: str) -> DataFrame:
    """Per city: means of the daily means at the latest version of the lakehouse table."""
    return w.city_means(m.read_version(spark, build_lakehouse(spark, root)))


def most_common_condition(spark: SparkSession, root: str) -> DataFrame:
    return w.most_common_condition(_readings(spark, root))


def day_night_average(spark: SparkSession, root: str) -> DataFrame:
    return w.day_night_average(_readings(spark, root))


def city_daily_series(spark: SparkSession, root: str, city: str = SERIES_CITY) -> DataFrame:
    """One city's daily high/low series; the city filter is pushed below the rollup."""
    readings_df = _readings(spark, root).where(F.col("city") == F.lit(city))
    return w.city_series(w.daily_rollup(readings_df), city)


def latest_reading_per_city(spark: SparkSession, root: str) -> DataFrame:
    return w.latest_per_city(_readings(spark, root)).select(
        "city", "poll_id", "country", "temp", "humidity", "weather_desc", "utc_timestamp",
        "local_timestamp")


def reading_surrogate_ids(spark: SparkSession, root: str,
                          loaded_at: dt.datetime = RUN_TIME) -> DataFrame:
    """Readings with a stable id from their natural key and the run's load time."""
    r = _readings(spark, root).select(*w.READING_KEY)
    return m.with_defaults(r, w.READING_KEY, {"loaded_at": F.lit(loaded_at)}).select(
        "id", "city", "utc_timestamp", "local_timestamp", "loaded_at")


def reading_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Polls breaking the readings table's key, uniqueness or city-reference rules."""
    polls = _polls(spark, root)
    cities = read_table(spark, root, "city_list")
    base = m.constraint_violations(polls, "poll_id", not_null=["city"], unique=["poll_id"],
                                   references={"city_id": (cities, "id")},
                                   unique_rule="unique:poll_id")
    accepted = w.accepted_readings(w.flatten_observations(polls))
    dup = m.constraint_violations(accepted, "poll_id", unique=list(w.READING_KEY),
                                  unique_rule="unique:reading_key")
    return base.unionByName(dup).select(F.col("row_id").alias("poll_id"), "rule")


def payload_rain_key(spark: SparkSession, root: str) -> DataFrame:
    """Polls whose JSON payload has a top-level 'rain' key, with its JSON and 1h amount."""
    polls = _polls(spark, root)
    amount = typed(json_object("rain_json"), T.DoubleType(), "$['1h']")
    return (json_key_filter(polls, "payload", "rain", "rain_json")
            .select("poll_id", "rain_json", amount.alias("rain_1h")))


def distinct_conditions(spark: SparkSession, root: str) -> DataFrame:
    return _readings(spark, root).select("weather_desc").distinct()


def approx_temperature_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Per city: reading count and sketch-based quartiles (rank error at most n / 10000)."""
    return stats.approx_quartiles(_readings(spark, root), "city", "temp")


def temperature_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.box_stats(_readings(spark, root), "city", "temp")


def temperature_density_curve(spark: SparkSession, root: str) -> DataFrame:
    return stats.density_curve(_readings(spark, root), "temp", 200)


def hourly_city_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly temperature and humidity per city, short gaps filled, for charts and forecasts."""
    return w.hourly_series(_readings(spark, root))
