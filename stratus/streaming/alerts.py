"""Live temperature alerts: each message is judged against its city's history before it.

A city's history is carried from batch to batch as a count and two sums, so a message is
judged once, when it arrives, and the result does not depend on how the topic is cut into
batches.  Everything a batch writes lies under its own id and is written anew if the
batch runs again, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators.keys import first_per_key
from stratus.operators.maintenance import read_parquet_or_none
from stratus.streaming.decode import decode_events
from stratus.streaming.sinks import run_to_completion, start_batch_sink

#: Messages of one city that a task goes through in a row, by offset.
STRETCH = 100_000
ALERT = T.StructType([T.StructField(name, kind) for name, kind in (
    ("partition", T.IntegerType()), ("offset", T.LongType()), ("city", T.StringType()), ("country", T.StringType()),
    ("temp", T.DoubleType()), ("event_time", T.TimestampType()), ("mean_temp", T.DoubleType()),
    ("std_temp", T.DoubleType()), ("temp_zscore", T.DoubleType()))])
_ORDER = ("offset", "partition")


def _totals(d: F.Column, over=None) -> dict[str, F.Column]:
    """Count, sums, least and greatest of d; sums are zero where there are no rows."""
    own = {"n": F.count(d), "s1": F.sum(d), "s2": F.sum(d * d), "lo": F.min(d), "hi": F.max(d)}
    own = {name: c.over(over) for name, c in own.items()} if over is not None else own
    return {name: c if name in ("lo", "hi") else F.coalesce(c, F.lit(0)) for name, c in own.items()}


def _combined(parts: list[str]) -> dict[str, F.Column]:
    """The totals of several stretches whose columns end in _<part>."""
    total = {name: sum((F.coalesce(f"{name}_{p}", F.lit(0)) for p in parts[1:]), F.coalesce(f"{name}_{parts[0]}", F.lit(0)))
             for name in ("n", "s1", "s2")}
    return total | {"lo": F.least(*[f"lo_{p}" for p in parts]), "hi": F.greatest(*[f"hi_{p}" for p in parts])}


def judge(new: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(judged messages, history after them).

    `new` has the decoded messages to judge, one per city and event time; `history` has
    city, base, n, s1, s2, lo and hi.  Sums are of differences from `base`, a city's first
    temperature, so they stay exact.  A busy city is cut into stretches of offsets; each is
    summed on its own and then told what lies before it.
    """
    known = history.select("city", "base", *[F.col(c).alias(f"{c}_old") for c in ("n", "s1", "s2", "lo", "hi")])
    first = new.groupBy("city").agg(F.min_by("temp", F.struct(*_ORDER)).alias("first"))
    bases = first.join(known, "city", "left").withColumn("base", F.coalesce("base", "first")).drop("first")
    rows = (new.join(bases.select("city", "base"), "city").withColumn("d", F.col("temp") - F.col("base"))
            .withColumn("stretch", F.floor(F.col("offset") / STRETCH)))
    stretches = rows.groupBy("city", "stretch").agg(*[c.alias(f"{n}_own") for n, c in _totals(F.col("d")).items()])
    earlier = Window.partitionBy("city").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    over = {n: {"lo": F.min, "hi": F.max}.get(n, F.sum)(f"{n}_own").over(earlier).alias(f"{n}_before")
            for n in ("n", "s1", "s2", "lo", "hi")}
    before = stretches.select("city", "stretch", *over.values()).join(bases.drop("base"), "city")
    within = Window.partitionBy("city", "stretch").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    judged = (rows.select("*", *[c.alias(f"{n}_near") for n, c in _totals(F.col("d"), within).items()])
              .join(before, ["city", "stretch"]).withColumns(_combined(["old", "before", "near"])))
    spread = F.greatest(F.col("s2") - F.col("s1") * F.col("s1") / F.col("n"), F.lit(0.0)) / (F.col("n") - 1)
    judged = (judged.where("n >= 2 and lo < hi").withColumn("mean_temp", F.col("base") + F.col("s1") / F.col("n"))
              .withColumn("std_temp", F.sqrt(spread))
              .withColumn("temp_zscore", (F.col("temp") - F.col("mean_temp")) / F.col("std_temp")))
    both = history.unionByName(rows.groupBy("city", "base").agg(*[c.alias(n) for n, c in _totals(F.col("d")).items()]))
    after = both.groupBy("city").agg(F.first("base").alias("base"), *[F.sum(c).alias(c) for c in ("n", "s1", "s2")],
                                     F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return judged.select(*ALERT.names), after


def alert_batch(raw: DataFrame, batch_id: int, folder: str, threshold: float = 2.0) -> None:
    """Judge one micro-batch and publish its alerts as messages keyed by city.

    A message without city, event time or temperature is skipped, and so is one whose city
    and event time were seen before.
    """
    spark = raw.sparkSession
    events = decode_events(raw).where("city is not null and event_time is not null and temp is not null")
    new = first_per_key(events.select(*ALERT.names[:6]), ["city", "event_time"], _ORDER)
    new = new.withColumn("event_date", F.to_date("event_time"))
    seen = read_parquet_or_none(spark, f"{folder}/seen")
    if seen is not None:
        seen = seen.where(F.col("batch_id") < batch_id).select("city", "event_time", "event_date")
        new = new.join(seen, ["event_date", "city", "event_time"], "left_anti")
    new = new.checkpoint()
    history = read_parquet_or_none(spark, f"{folder}/history")
    last = history.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0] if history is not None else None
    history = (spark.createDataFrame([], "city string, base double, n long, s1 double, s2 double, lo double, hi double")
               if last is None else history.where(F.col("batch_id") == last).drop("batch_id"))
    judged, after = judge(new, history)
    alerts = judged.where(F.abs("temp_zscore") > threshold)
    value = F.to_json(F.struct(*ALERT.names), {"ignoreNullFields": "false"})
    for rows, name in ((alerts.select(F.col("city").cast("binary").alias("key"), value.cast("binary").alias("value")), "alerts"),
                       (after, "history"), (new.select("city", "event_time", "event_date"), "seen")):
        rows.write.mode("overwrite").parquet(f"{folder}/{name}/batch_id={batch_id}")


def run_temperature_alerts(spark: SparkSession, stream: DataFrame, folder: str, threshold: float = 2.0,
                           trigger: dict | None = None) -> DataFrame:
    """Judge all available messages of the topic; return every alert published so far."""
    run_to_completion([start_batch_sink(stream, lambda b, i: alert_batch(b, i, folder, threshold),
                                        f"{folder}/_checkpoints/alerts", trigger)])
    published = read_parquet_or_none(spark, f"{folder}/alerts")
    if published is None:
        return spark.createDataFrame([], ALERT)
    return published.select(F.from_json(F.col("value").cast("string"), ALERT).alias("alert")).select("alert.*")
