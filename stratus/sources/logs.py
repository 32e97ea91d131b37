"""Log search: lines of text log files matching a pattern, parsed into time, level, message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# '[yyyy-MM-dd HH:mm] LEVEL: message'
LINE = r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2})\] ([^:]+): (.*)$"


def log_errors(spark: SparkSession, paths, pattern: str = "ERROR") -> DataFrame:
    """Lines containing ``pattern`` (case-sensitive, anywhere) with their file's base name,
    the bracketed time, the level and the message after ': '."""
    lines = spark.read.text(paths).select(F.col("_metadata.file_name").alias("file_name"),
                                          F.col("value").alias("line"))
    hits = lines.where(F.col("line").contains(pattern))
    parsed = F.regexp_extract("line", LINE, 1)
    return hits.select(
        "file_name",
        F.try_to_timestamp(F.when(parsed != "", parsed), F.lit("yyyy-MM-dd HH:mm"))
        .cast("timestamp_ntz").alias("log_time"),
        F.when(parsed != "", F.regexp_extract("line", LINE, 2)).alias("level"),
        F.when(parsed != "", F.regexp_extract("line", LINE, 3)).alias("message"),
        "line")
