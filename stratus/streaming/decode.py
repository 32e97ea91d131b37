"""Sources of weather messages and their decoding into typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import ntz_epoch
from stratus.functions.json import json_object, utf8_text, with_parsed_json
from stratus.schemas import TABLES, WEATHER_EVENT

WALL_CLOCK = "yyyy-MM-dd HH:mm:ss"
ARRIVAL_ORDER = ("kafka_timestamp", "partition", "offset")


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Stream the weather topic from files with the topic's columns (key, value, topic,
    partition, offset, timestamp); ``path`` is a folder or a glob of files."""
    reader = spark.readStream.schema(TABLES["weather_messages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(path)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to the topic from the latest offset; lost offsets do not stop the query."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", "false").load())


def utc_text_to_instant(c) -> F.Column:
    """'yyyy-MM-dd HH:mm:ss' text read as a UTC instant, whatever the session zone; NULL if bad."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit(WALL_CLOCK + "XXX"))


def wall_text_to_ntz(c) -> F.Column:
    """'yyyy-MM-dd HH:mm:ss' text as a wall-clock ``timestamp_ntz``; NULL if it does not parse.

    Parsed as if at UTC and shifted onto the NTZ epoch, so no zone is involved.
    """
    instant = utc_text_to_instant(c)
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), ntz_epoch())


def decode_events(raw: DataFrame) -> DataFrame:
    """Bytes -> JSON -> the 11 typed reading fields, plus event time and local wall clock.

    Fields that are absent, null or mistyped are NULL; a value that is not a JSON
    object gives NULL everywhere.  Works on batch and streaming frames alike.
    """
    v = F.col("_v")
    parsed = with_parsed_json(raw, utf8_text("value"), WEATHER_EVENT, "_v")
    return parsed.select(
        "partition", "offset", F.col("timestamp").alias("kafka_timestamp"),
        *[v[f.name].alias(f.name) for f in WEATHER_EVENT.fields],
    ).select(
        "partition", "offset", "kafka_timestamp", "city", "country", "lat", "lon", "temp",
        "humidity", "weather_desc", "dt", "timezone_offset",
        utc_text_to_instant("utc_timestamp").alias("event_time"),
        wall_text_to_ntz("local_timestamp").alias("local_time"),
    )


def is_json_object(value_col: str = "value") -> F.Column:
    """True when the message value is exactly one JSON object in UTF-8."""
    return json_object(utf8_text(value_col)).isNotNull()
