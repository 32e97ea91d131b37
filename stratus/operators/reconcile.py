"""Comparison of readings that two collectors stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_readings(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Per city and UTC day: rows and mean temperature and humidity of each side, and the times both hold.

    Both sides have city, at (an instant), temp and humidity.  They are stacked and folded per
    city and time, then per day, so neither side is joined with the other.
    """
    sides, measures = ("batch", "stream"), ("temp", "humidity")
    rows = (batch.select(F.lit("batch").alias("side"), "city", "at", *measures)
            .unionByName(stream.select(F.lit("stream").alias("side"), "city", "at", *measures)))
    own = {side: F.col("side") == side for side in sides}
    times = rows.groupBy("city", "at").agg(
        *[F.count_if(own[s]).alias(f"{s}_readings") for s in sides],
        *[f(F.when(own[s], F.col(m).cast("double"))).alias(f"{s}_{m}_{name}")
          for s in sides for m in measures for name, f in (("sum", F.sum), ("n", F.count))])
    return times.groupBy("city", F.to_date("at").alias("day")).agg(
        *[F.sum(f"{s}_readings").alias(f"{s}_readings") for s in sides],
        F.count_if((F.col("batch_readings") > 0) & (F.col("stream_readings") > 0)).alias("shared_times"),
        *[F.try_divide(F.sum(f"{s}_{m}_sum"), F.sum(f"{s}_{m}_n")).alias(f"{s}_avg_{m}") for m in measures for s in sides])
