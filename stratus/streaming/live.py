"""Running statistics and finished windows of the weather stream, stored by micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.streaming.decode import decode_events
from stratus.streaming.ingest import StreamStore
from stratus.streaming.sinks import append_new_keys, run_to_completion, stamped, start_batch_sink
from stratus.streaming.windows import finalized_windows


def live_stats(raw: DataFrame) -> DataFrame:
    """Running message count (all messages), mean decoded temperature, latest event time."""
    d = decode_events(raw)
    return d.agg(F.count(F.lit(1)).alias("record_count"), F.avg("temp").alias("avg_temp"),
                 F.max("event_time").alias("latest_event_time"))


def run_live_stats(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str,
                   trigger: dict | None = None) -> DataFrame:
    """Keep the complete-mode result in a table; each micro-batch replaces the previous row."""
    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    run_to_completion([start_batch_sink(live_stats(stream), replace, checkpoint, trigger,
                                        output_mode="complete")])
    return spark.read.parquet(path)


def run_stream_windows(spark: SparkSession, stream: DataFrame, store: StreamStore,
                       delay: str = "10 minutes", trigger: dict | None = None) -> DataFrame:
    """Append each finished sliding window once, with its bounds and ``processed_at``.

    The query has a single stateful operator, so it runs with one watermark for both
    late-row filtering and window eviction: a message is dropped from exactly the
    windows that end at or before the watermark of the trigger it arrives in.  (With
    several stateful operators allowed, Spark filters late rows with the watermark
    of one trigger earlier.)
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        append_new_keys(stamped(batch, batch_id), store.windows, ["window_start", "city", "country"],
                        ["window_end"])

    windows = finalized_windows(decode_events(stream), delay)
    key = "spark.sql.streaming.statefulOperator.allowMultiple"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        run_to_completion([start_batch_sink(windows, append, store.checkpoint("windows"),
                                            trigger)])
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
    return spark.read.parquet(store.windows)


def dedupe_events(events: DataFrame, delay: str = "15 minutes") -> DataFrame:
    """Drop repeated (city, event time) messages arriving within ``delay`` of the first.

    State for a key is kept until the watermark passes its event time plus ``delay``;
    older replays are caught at the sink, which checks stored keys.
    """
    return (events.where(F.col("city").isNotNull() & F.col("event_time").isNotNull())
            .withWatermark("event_time", delay)
            .dropDuplicatesWithinWatermark(["city", "event_time"]))

