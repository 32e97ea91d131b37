"""Publishing readings as topic messages: key = city, value = UTF-8 JSON of the reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions import ntz_epoch

WALL_CLOCK = "yyyy-MM-dd HH:mm:ss"


def encode_events(readings: DataFrame, topic: str = "weather-data") -> DataFrame:
    """Readings as messages in the format the stream consumer decodes.

    ``dt`` is the epoch second of ``utc_timestamp`` and ``timezone_offset`` the seconds
    from UTC to local time; both timestamps are written as 'yyyy-MM-dd HH:mm:ss'.
    Every field is present in every message, NULL ones as JSON null.
    """
    epoch_ntz = ntz_epoch()
    utc_s = F.unix_seconds("utc_timestamp")
    local_s = F.timestamp_diff("SECOND", epoch_ntz, F.col("local_timestamp"))
    value = F.to_json(F.struct(
        "city", "country", "lat", "lon", "temp", "humidity", "weather_desc",
        F.date_format("utc_timestamp", WALL_CLOCK).alias("utc_timestamp"),
        F.date_format("local_timestamp", WALL_CLOCK).alias("local_timestamp"),
        utc_s.alias("dt"), (local_s - utc_s).cast("int").alias("timezone_offset")),
        {"ignoreNullFields": "false"})
    return readings.select(F.col("city").cast("binary").alias("key"),
                           value.cast("binary").alias("value"), F.lit(topic).alias("topic"))


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Write messages as a folder of the topic's shape (key and value bytes per row)."""
    messages.write.mode("append").parquet(path)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write messages to a Kafka topic; the topic partitions them by key."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
