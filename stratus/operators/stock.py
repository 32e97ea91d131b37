"""Use of the rental shop's stock over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_stock_use(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film and store: copies, the most rentals at one moment, and when that was first so.

    A rental counts from its start until just before its return, without end if it has none;
    rentals returned at or before their start, or of unknown copies, do not count.  Starts and
    returns are netted per moment and per day first; each day then begins with the rentals
    still out, so the history of a popular film is gone through by many tasks, day by day.
    """
    item = ["film_id", "store_id"]
    held = (rental.where("return_date is null or return_date > rental_date")
            .join(inventory.select("inventory_id", *item), "inventory_id"))
    moves = (held.select(*item, F.explode(F.array(
                F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("change")),
                F.struct(F.col("return_date").alias("at"), F.lit(-1).alias("change")))).alias("move"))
             .select(*item, "move.*").where("at is not null")
             .groupBy(*item, "at").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at")))
    earlier = Window.partitionBy(*item).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (moves.groupBy(*item, "day").agg(F.sum("change").alias("change"))
            .select(*item, "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("out")))
    so_far = Window.partitionBy(*item, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    peaks = (moves.withColumn("own", F.sum("change").over(so_far)).join(days, [*item, "day"])
             .groupBy(*item).agg(F.min(F.struct((-F.col("out") - F.col("own")).alias("level"), "at")).alias("peak")))
    copies = inventory.groupBy(*item).agg(F.count("*").alias("copies"))
    return (copies.join(peaks, item, "left")
            .select(*item, "copies", F.coalesce(-F.col("peak.level"), F.lit(0)).alias("peak_rentals"),
                    F.col("peak.at").alias("peak_from")))
