"""Distribution statistics: quartiles, box plots, histograms, density curves, column profiles.

All of them are aggregates with map-side combining.  ``exact_quantiles`` selects values by
their rank among range-partitioned counts; ``approx_quartiles`` uses a mergeable sketch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    keys: Sequence[str] = (), name: str = "q") -> DataFrame:
    """Per group: ``n`` and exact quantiles (array ``name``) by linear interpolation at
    position (n - 1) * p of the sorted non-null values.

    Equal values are counted, and the counts are dealt to tasks by ranges of (group,
    value), so a large group lies in many tasks.  The totals of the ranges say in which of
    them a wanted rank lies; only those are counted through in order.  No group is held
    in memory, whatever its size.  Groups without values have no row.
    """
    keys = list(keys)
    counts = (df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
              .groupBy(*keys, "_v").agg(F.count("*").alias("_c")).repartitionByRange(*keys, "_v")
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    group = Window.partitionBy(*(keys or [F.lit(0)]))
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = (F.col("n") - 1).cast("double")
    ranks = F.array(*[f(place * p).cast("long") for p in probs for f in (F.floor, F.ceil)])
    wanted = (counts.groupBy(*keys, "_range").agg(F.sum("_c").alias("_size"))
              .select("*", F.sum("_size").over(before).alias("_end"), F.sum("_size").over(group).alias("n"))
              .withColumn("_first", F.col("_end") - F.col("_size")).withColumn("_ranks", ranks)
              .where(F.exists("_ranks", lambda r: (r >= F.col("_first")) & (r < F.col("_end")))))
    wanted = wanted.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_range", "_first", "n", "_ranks")
    same = counts["_range"] == wanted["_range"]
    for i, k in enumerate(keys):
        same &= counts[k].eqNullSafe(wanted[f"_k{i}"])
    running = (Window.partitionBy(*keys, "_range").orderBy("_v")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.col("_first") + F.sum("_c").over(running)  # the rank after this value's last one
    found = (counts.join(wanted, same).drop(wanted["_range"]).withColumn("_last", last)
             .select(*keys, "n", "_v", F.posexplode("_ranks").alias("_at", "_rank"), "_last", "_c")
             .where((F.col("_rank") < F.col("_last")) & (F.col("_rank") >= F.col("_last") - F.col("_c")))
             .groupBy(*keys, "n").agg(*[F.max(F.when(F.col("_at") == i, F.col("_v"))).alias(f"_q{i}")
                                        for i in range(2 * len(probs))]))
    quantiles = [F.col(f"_q{2 * i}") + (place * p - F.floor(place * p)) * (F.col(f"_q{2 * i + 1}") - F.col(f"_q{2 * i}"))
                 for i, p in enumerate(probs)]
    return found.select(*keys, "n", F.array(*quantiles).alias(name))


def approx_quartiles(df: DataFrame, key: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Per group: exact row count and approximate quartiles that are actual values.

    With ``accuracy`` A the rank of each returned value is within n / A of p * n.
    """
    q = F.percentile_approx(value, list(QUARTILES), accuracy)
    return (df.where(F.col(value).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(key, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))]))


def box_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per group: quartiles (linear interpolation), whiskers at the last values within
    1.5 IQR of the box, and the number of values outside them.

    The (group, value) pairs are checkpointed once, so the quartile passes and the
    whisker pass do not recompute the input.
    """
    vals = df.where(F.col(value).isNotNull()).select(key, value).checkpoint()
    q = (exact_quantiles(vals, value, QUARTILES, [key], "_q")
         .select(key, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3")))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    v = F.col(value)
    return (vals.join(q, [key], "inner")
            .groupBy(key, "q1", "median", "q3")
            .agg(F.min(F.when(v >= lo, v)).alias("lower_whisker"),
                 F.max(F.when(v <= hi, v)).alias("upper_whisker"),
                 F.count_if((v < lo) | (v > hi)).alias("outliers")))


def histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max; the last bin is closed; empty bins are kept.

    A first aggregate fixes min and max (one row to the driver); the bin counts are
    then a single partial aggregate over ``width_bucket``.  When min = max every
    value is in bin 1 and all bins have width 0.
    """
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    s = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = df.sparkSession
    schema = T.StructType([T.StructField("bin", T.IntegerType()),
                           T.StructField("bin_start", T.DoubleType()),
                           T.StructField("bin_end", T.DoubleType())])
    if s is None or s["lo"] is None:
        grid = spark.createDataFrame([(i, None, None) for i in range(1, bins + 1)], schema)
        return grid.withColumn("count", F.lit(0).cast("long"))
    lo, hi = float(s["lo"]), float(s["hi"])
    width = (hi - lo) / bins
    grid = spark.createDataFrame(
        [(i, lo + (i - 1) * width, lo + i * width) for i in range(1, bins + 1)], schema)
    if hi == lo:
        b = F.lit(1)
    else:
        near = F.width_bucket(F.col("v"), F.lit(lo), F.lit(hi), F.lit(bins)).cast("int")
        # rounding may put a value on a bound one bin off: the published bounds decide
        b = (F.when(F.col("v") < F.lit(lo) + (near - 1) * F.lit(width), near - 1)
             .when(F.col("v") >= F.lit(lo) + near * F.lit(width), near + 1).otherwise(near))
        b = F.greatest(F.lit(1), F.least(b, F.lit(bins)))
    counts = vals.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return (grid.join(counts, ["bin"], "left")
            .select("bin", "bin_start", "bin_end",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def _sample_std(weighted: DataFrame, n: int) -> float | None:
    """Sample standard deviation from (value, multiplicity) rows, two-pass for accuracy."""
    if n < 2:
        return None
    mean = weighted.agg(F.sum(F.col("w") * F.col("v")) / F.lit(n)).first()[0]
    ss = weighted.agg(F.sum(F.col("w") * F.pow(F.col("v") - F.lit(mean), 2))).first()[0]
    return math.sqrt(ss / (n - 1))


def density_curve(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of all values on an even grid of ``points`` from min to max.

    Bandwidth is the sample standard deviation times n^(-1/5).  Values are first
    collapsed to (value, multiplicity) and checkpointed; small aggregates over them
    fix min, max, n and the bandwidth (single rows to the driver).  Each value is
    expanded against the literal grid inside the same generated-code stage that sums
    per grid point, so only ``points`` partial sums per task are shuffled.
    """
    vals = (df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
            .groupBy("v").agg(F.count(F.lit(1)).alias("w")).checkpoint())
    s = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("w").alias("n")).first()
    spark = df.sparkSession
    schema = T.StructType([T.StructField("point_index", T.IntegerType()),
                           T.StructField("x", T.DoubleType()),
                           T.StructField("density", T.DoubleType())])
    if s is None or not s["n"]:
        return spark.createDataFrame([], schema)
    lo, hi, n = s["lo"], s["hi"], s["n"]
    sd = _sample_std(vals, n)
    h = sd * n ** (-0.2) if sd is not None else None
    xs = [lo + k * (hi - lo) / (points - 1) for k in range(points)]
    if not h:
        return spark.createDataFrame([(k, float(x), None) for k, x in enumerate(xs)], schema)
    grid = F.posexplode(F.array(*[F.lit(float(x)) for x in xs])).alias("point_index", "x")
    kernel = F.col("w") * F.exp(-0.5 * F.pow((F.col("x") - F.col("v")) / F.lit(h), 2))
    norm = n * h * math.sqrt(2 * math.pi)
    return (vals.select(grid, "v", "w")
            .groupBy("point_index", "x").agg(F.sum(kernel).alias("s"))
            .select(F.col("point_index").cast("int"), F.col("x").cast("double"),
                    (F.col("s") / F.lit(norm)).alias("density")))


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: Spark type, row count, non-null count, nulls and, for numeric columns,
    mean, sample std, min, linear-interpolated quartiles and max.

    One aggregate computes the counts and moments of every column; the quartiles of
    the numeric columns come from ``exact_quantiles`` and are joined on the column name.
    """
    cols = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric_cols = [c for c in cols if isinstance(types[c], _NUMERIC)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    entries = []
    for i, c in enumerate(cols):
        numeric = c in numeric_cols
        aggs += [F.count(c).alias(f"c{i}")]
        if numeric:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
                     F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
        null = F.lit(None).cast("double")
        entries.append(F.struct(
            F.lit(c).alias("column_name"), F.lit(types[c].simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("count"),
            (F.col(f"mean{i}") if numeric else null).alias("mean"),
            (F.col(f"std{i}") if numeric else null).alias("std"),
            (F.col(f"min{i}") if numeric else null).alias("min"),
            (F.col(f"max{i}") if numeric else null).alias("max")))
    wide = df.agg(*aggs)
    profile = (wide.select(F.col("_rows").alias("rows"), F.inline(F.array(*entries)))
               .select("column_name", "data_type", "rows", "count",
                       (F.col("rows") - F.col("count")).alias("null_count"),
                       "mean", "std", "min", "max"))
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_x"))
                      for c in numeric_cols]).cast("array<struct<column_name:string,_x:double>>")
    quartiles = exact_quantiles(df.select(F.inline(named)), "_x", QUARTILES, ["column_name"], "_q").drop("n")
    return (profile.join(quartiles, "column_name", "left")
            .select("column_name", "data_type", "rows", "count", "null_count", "mean", "std",
                    "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"), "max"))
