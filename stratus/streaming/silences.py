"""Watchdog over the weather topic: when a city falls silent and when it is heard again.

A city's arrivals are kept as runs: stretches of time in which no gap between two arrivals
is longer than the limit.  Runs of a new batch are merged with the stored ones, so a message
that arrives late closes or splits the gap it falls into, and neither the order of messages
nor the size of batches matters.  The gaps between runs are the silences.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.operators.maintenance import read_parquet_or_none
from stratus.streaming.decode import decode_events
from stratus.streaming.sinks import run_to_completion, start_batch_sink

LIMIT = dt.timedelta(hours=6)
RUNS = "city string, run_from timestamp, run_to timestamp"
SILENCES = "city string, silent_from timestamp, heard_again timestamp"


def arrival_runs(arrivals: DataFrame, limit: dt.timedelta = LIMIT) -> DataFrame:
    """Short runs (city, run_from, run_to) that cover the arrivals (city, at).

    Arrivals within one span of the limit's length are one run, so a busy city is reduced in
    every task to a row for each span before anything is shuffled.
    """
    span = F.floor(F.unix_micros("at") / F.lit(limit // dt.timedelta(microseconds=1)))
    return (arrivals.where("at is not null").groupBy("city", span.alias("span"))
            .agg(F.min("at").alias("run_from"), F.max("at").alias("run_to")).drop("span"))


def merge_runs(runs: DataFrame, limit: dt.timedelta = LIMIT) -> DataFrame:
    """Join runs of a city that overlap or lie no further apart than the limit."""
    order = Window.partitionBy("city").orderBy("run_from", "run_to")
    heard = F.max("run_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("run_from") > heard + F.lit(limit), F.lit(True))
    return (runs.withColumn("fresh", fresh.cast("int")).withColumn("run", F.sum("fresh").over(order))
            .groupBy("city", "run").agg(F.min("run_from").alias("run_from"), F.max("run_to").alias("run_to"))
            .drop("run"))


def silences(runs: DataFrame, limit: dt.timedelta = LIMIT) -> DataFrame:
    """The gaps after merged runs; heard_again is null while a city is still silent.

    The clock is the latest arrival of all, that of messages without a city included.
    """
    clock = F.timestamp_micros(F.lit(runs.agg(F.max(F.unix_micros("run_to"))).first()[0]).cast("long"))
    following = F.lead("run_from").over(Window.partitionBy("city").orderBy("run_from"))
    return (runs.withColumn("heard_again", following).where("city is not null")
            .where(F.col("heard_again").isNotNull() | (clock > F.col("run_to") + F.lit(limit)))
            .select("city", F.col("run_to").alias("silent_from"), "heard_again"))


def _before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The runs that the last batch before this one left."""
    stored = read_parquet_or_none(spark, f"{folder}/runs")
    last = stored.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0] if stored is not None else None
    if last is None:
        return spark.createDataFrame([], RUNS)
    return stored.where(F.col("batch_id") == last).drop("batch_id")


def watch_batch(raw: DataFrame, batch_id: int, folder: str, limit: dt.timedelta = LIMIT) -> None:
    """Merge one micro-batch into the runs and store the silences as they stand after it.

    Both are written under the batch's own id, and anew if the batch runs again.
    """
    arrivals = decode_events(raw).select("city", F.col("kafka_timestamp").alias("at"))
    known = _before(raw.sparkSession, folder, batch_id)
    runs = merge_runs(known.unionByName(arrival_runs(arrivals, limit)), limit).checkpoint()
    silences(runs, limit).write.mode("overwrite").parquet(f"{folder}/silences/batch_id={batch_id}")
    runs.write.mode("overwrite").parquet(f"{folder}/runs/batch_id={batch_id}")


def run_silence_watchdog(spark: SparkSession, stream: DataFrame, folder: str, limit: dt.timedelta = LIMIT,
                         trigger: dict | None = None) -> DataFrame:
    """Watch all available messages of the topic; return the silences as they stand now."""
    run_to_completion([start_batch_sink(stream, lambda b, i: watch_batch(b, i, folder, limit),
                                        f"{folder}/_checkpoints/silences", trigger)])
    stored = read_parquet_or_none(spark, f"{folder}/silences")
    if stored is None:
        return spark.createDataFrame([], SILENCES)
    last = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == last).drop("batch_id")
