"""The batch weather job: polls -> stored readings -> daily table -> city table.

Stored tables live under a warehouse folder:

- ``readings``   append-only, partitioned by the local ``month`` ('yyyy-MM'); first
                 write wins per (city, utc_timestamp, local_timestamp)
- ``daily``      partitioned by ``date``; rows are replaced whole by (city, date)
- ``city``       one row per city, maintained by upsert
- ``quarantine`` rejected polls with the reason, once per poll id

Only the (city, date) keys a run adds are recomputed: readings are read from the
touched months only, and only the touched days of the daily table are rewritten
(files of other days stay as they are).  Re-running with the same or older polls adds no
reading, so nothing is written and no stored table changes.  Intermediate
results are cut from their lineage with ``checkpoint()`` (the shared checkpoint
folder) before the stored tables they were computed from are rewritten.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators.maintenance import read_parquet_or_none, rows_to_insert, table_exists, upsert
from stratus.operators.weather import (READING_KEY, REQUIRED_FIELDS, accepted_readings,
                                       city_rollup, daily_rollup, flatten_observations)
from stratus.schemas import READING_COLUMNS
from stratus.session import prepare_session
from stratus.sources.files import write_partitioned
from stratus.streaming.sinks import append_new_keys

READING_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()), T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()), T.StructField("temp", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()), T.StructField("weather_desc", T.StringType()),
    T.StructField("utc_timestamp", T.TimestampType()),
    T.StructField("local_timestamp", T.TimestampNTZType()),
])
DAILY_COLUMNS = ("city", "date", "max_temp", "min_temp", "avg_humidity", "country")
CITY_COLUMNS = ("city", "country", "avg_max_temp", "avg_min_temp", "avg_humidity")
CITY_MEASURES = ("avg_max_temp", "avg_min_temp", "avg_humidity")


@dataclass(frozen=True)
class WeatherStore:
    """Locations of the stored weather tables under one warehouse folder."""
    root: str

    @property
    def readings(self) -> str:
        return f"{self.root}/readings"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily"

    @property
    def city(self) -> str:
        return f"{self.root}/city"

    @property
    def begun(self) -> str:
        """City-days whose rollups each run set out to refresh."""
        return f"{self.root}/begun"

    @property
    def finished(self) -> str:
        """Runs that refreshed all of theirs."""
        return f"{self.root}/finished"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table, or an empty frame of its schema before the first write."""
    return read_parquet_or_none(spark, path) or spark.createDataFrame([], schema)


def month_of(c) -> F.Column:
    """Partition value of a day: its 'yyyy-MM' month."""
    return F.date_format(c, "yyyy-MM")


def stored_readings(spark: SparkSession, store: WeatherStore,
                    months: list[str] | None = None) -> DataFrame:
    schema = T.StructType(READING_SCHEMA.fields + [T.StructField("month", T.StringType())])
    stored = _read_or_empty(spark, store.readings, schema)
    if months is not None:
        stored = stored.where(F.col("month").isin(months))
    return stored.select(*READING_COLUMNS)


def stored_daily(spark: SparkSession, store: WeatherStore, dates: list | None = None) -> DataFrame:
    schema = T.StructType([
        T.StructField("city", T.StringType()), T.StructField("max_temp", T.DoubleType()),
        T.StructField("min_temp", T.DoubleType()), T.StructField("avg_humidity", T.DoubleType()),
        T.StructField("country", T.StringType()), T.StructField("date", T.DateType())])
    daily = _read_or_empty(spark, store.daily, schema)
    if dates is not None:
        daily = daily.where(F.col("date").isin(dates))
    return daily.select(*DAILY_COLUMNS)


def stored_city(spark: SparkSession, store: WeatherStore) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType() if c in ("city", "country")
                                         else T.DoubleType()) for c in CITY_COLUMNS])
    versions = _read_or_empty(spark, store.city, T.StructType([*schema.fields, _VERSION]))
    return versions.where(F.col("version") == _city_version(spark, store)).select(*CITY_COLUMNS)


_VERSION = T.StructField("version", T.IntegerType())


def _city_version(spark: SparkSession, store: WeatherStore) -> int:
    """The newest whole copy of the city table, 0 before the first."""
    versions = read_parquet_or_none(spark, store.city)
    return (versions.agg(F.max("version")).first()[0] or 0) if versions is not None else 0


def _unfinished(spark: SparkSession, store: WeatherStore) -> DataFrame:
    """City-days of runs that broke off before their rollups were stored."""
    begun = _read_or_empty(spark, store.begun, "city string, date date, run string")
    done = _read_or_empty(spark, store.finished, "run string")
    return begun.join(done, "run", "left_anti")


def rejection_reason(flat: DataFrame):
    """Why a poll gives no reading: 'no_response', 'http_<status>' or 'missing:<field>'."""
    reason = F.lit(None).cast("string")
    for f in reversed(REQUIRED_FIELDS):
        reason = F.when(F.col(f).isNull(), F.lit(f"missing:{f}")).otherwise(reason)
    return (F.when(F.col("status").isNull(), F.lit("no_response"))
            .when(F.col("status") != 200, F.concat(F.lit("http_"), F.col("status").cast("string")))
            .otherwise(reason))


def run_weather_etl(spark: SparkSession, polls: DataFrame, store: WeatherStore) -> dict:
    """Ingest one batch of polls into the stored tables; returns the stored tables.

    Safe to repeat: a batch whose readings are all stored already writes nothing.  The
    city-days that a run touches are noted before its readings are appended, so if it
    breaks off at any point, the next run brings their rollups up to date.
    """
    prepare_session(spark)
    flat = flatten_observations(polls).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = (flat.where(F.col("rejected"))
                    .select("poll_id", "city", "status", "requested_at",
                            rejection_reason(flat).alias("reason")))
        append_new_keys(rejected, store.quarantine, ["poll_id"], ["requested_at"])
        accepted = accepted_readings(flat)
        # a reading's key fixes its month, so only the batch's months of history are read
        months = sorted(r[0] for r in
                        accepted.select(month_of("local_timestamp")).distinct().collect())
        new = rows_to_insert(stored_readings(spark, store, months), accepted, READING_KEY,
                             ["requested_at", "poll_id"]).select(*READING_COLUMNS).checkpoint()
    finally:
        flat.unpersist()
    run = uuid.uuid4().hex
    left = _unfinished(spark, store).checkpoint()
    touched = (new.select("city", F.to_date("local_timestamp").alias("date"))
               .union(left.select("city", "date")).distinct().checkpoint())
    if touched.isEmpty():
        return load_store(spark, store)
    touched.withColumn("run", F.lit(run)).write.mode("append").parquet(store.begun)
    if not new.isEmpty():
        write_partitioned(new.withColumn("month", month_of("local_timestamp")), store.readings, "month")

    if table_exists(spark, store.readings):  # not if the first run of all broke off before them
        dates = sorted(r[0] for r in touched.select("date").distinct().collect())
        _refresh_daily(spark, store, touched, dates)
        _upsert_cities(spark, store, touched.select("city").distinct())
    runs = left.select("run").union(spark.createDataFrame([(run,)], "run string")).distinct()
    runs.write.mode("append").parquet(store.finished)
    return load_store(spark, store)


def _refresh_daily(spark: SparkSession, store: WeatherStore, touched: DataFrame,
                   dates: list) -> None:
    """Recompute the touched (city, date) rows over all readings and replace them.

    ``dates`` is the short list of days the run touches: readings are read from
    their months only, and only those days of the daily table are rewritten
    (dynamic partition overwrite).
    """
    months = sorted({d.strftime("%Y-%m") for d in dates})
    readings_all = (spark.read.parquet(store.readings).where(F.col("month").isin(months))
                    .withColumn("date", F.to_date("local_timestamp")))
    fresh = daily_rollup(readings_all.join(touched, ["city", "date"], "left_semi")
                         .select(*READING_COLUMNS))
    old = stored_daily(spark, store, dates)
    kept = old.join(touched, ["city", "date"], "left_anti")
    new_parts = kept.unionByName(fresh.select(*DAILY_COLUMNS)).checkpoint()
    write_partitioned(new_parts, store.daily, "date", mode="overwrite", dynamic_overwrite=True)


def _upsert_cities(spark: SparkSession, store: WeatherStore, cities: DataFrame) -> None:
    """Recompute the touched cities from the daily table and upsert them (country kept).

    The result is a new version beside the old one, which stays whole until the write ends.
    """
    daily = stored_daily(spark, store)
    fresh = city_rollup(daily.join(cities, ["city"], "left_semi")).select(*CITY_COLUMNS)
    merged = upsert(stored_city(spark, store), fresh, ["city"], CITY_MEASURES).checkpoint()
    store_cities(spark, store, merged)


def store_cities(spark: SparkSession, store: WeatherStore, merged: DataFrame) -> None:
    """Store a new version of the whole city table; readers see it once it is complete."""
    version = _city_version(spark, store) + 1
    merged.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(store.city)


def load_store(spark: SparkSession, store: WeatherStore) -> dict:
    return {"readings": stored_readings(spark, store), "daily": stored_daily(spark, store),
            "city": stored_city(spark, store)}
