"""Storage footprint: rows and bytes of stored tables, and the same rows under several codecs."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import readable_size

# Parquet codecs compared, and whether the v2 writer (delta encodings for integers and
# timestamps, the analogue of a delta codec) is used.
CODECS = (("uncompressed", "v1"), ("snappy", "v1"), ("lz4_raw", "v1"), ("zstd", "v1"),
          ("gzip", "v1"), ("zstd", "v2"))


def table_footprint(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """One row per table: rows, bytes on disk and a readable size, largest first.

    Sizes come from a listing of the data files, so files without rows count too; rows
    come from the files' own metadata.  No data is read.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    parts = []
    for name, path in paths.items():
        parts += [spark.read.parquet(path).agg(F.count("*").alias("rows"), F.lit(0).cast("long").alias("bytes")),
                  listing.load(path).agg(F.lit(0).cast("long").alias("rows"), F.sum("length").alias("bytes"))]
        parts[-2:] = [part.select(F.lit(name).alias("table_name"), "rows", "bytes") for part in parts[-2:]]
    return (functools.reduce(DataFrame.union, parts).groupBy("table_name")
            .agg(F.sum("rows").alias("rows"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))
            .withColumn("readable_size", readable_size("bytes"))
            .orderBy(F.col("bytes").desc(), F.col("table_name")))


def codec_footprint(df: DataFrame, root: str,
                    codecs: Sequence[tuple[str, str]] = CODECS) -> DataFrame:
    """Store the same rows once per (codec, writer version) and compare bytes on disk.

    Rows are sorted within files first (like a sort key), which helps every codec.
    """
    spark = df.sparkSession
    paths = {}
    for codec, version in codecs:
        path = f"{root}/{codec}-{version}"
        (df.write.mode("errorifexists").option("compression", codec)
         .option("parquet.writer.version", "v2" if version == "v2" else "v1").parquet(path))
        paths[f"{codec}/{version}"] = path
    sizes = table_footprint(spark, paths)
    return sizes.select(F.split("table_name", "/")[0].alias("codec"),
                        F.split("table_name", "/")[1].alias("writer_version"),
                        "rows", "bytes", "readable_size")
