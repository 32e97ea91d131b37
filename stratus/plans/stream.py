"""Weather topic jobs: decoding, statistics over the recorded stream, and the streaming
ingest, live statistics and finished windows run as Structured Streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import weather as w
from stratus.operators.reconcile import reconcile_readings
from stratus.plans.weather import _readings
from stratus.session import run_dir, prepare_session
from stratus.sources.tables import read_table, table_path
from stratus.streaming import live
from stratus.streaming.alerts import run_temperature_alerts
from stratus.streaming.consumer import run_weather_consumer
from stratus.streaming.decode import decode_events, read_event_stream
from stratus.streaming.ingest import StreamStore, run_ingest, set_aside, stored_readings
from stratus.streaming.publish import encode_events, publish_to_folder
from stratus.streaming.silences import run_silence_watchdog
from stratus.streaming.arrival_windows import run_arrival_windows
from stratus.streaming.windows import arrival_cut_windows


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return decode_events(read_table(spark, root, "weather_messages"))


def topic_files(root: str) -> str:
    """The recorded topic as a streaming file source (a glob naming its one dataset)."""
    path = table_path(root, "weather_messages")
    return path[: -len(".parquet")] + "[.]parquet"


def decode_weather_messages(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root)


def city_averages(spark: SparkSession, root: str) -> DataFrame:
    return w.city_averages(_decoded(spark, root))


def hourly_trends(spark: SparkSession, root: str) -> DataFrame:
    return w.hourly_trends(_decoded(spark, root))


def temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return w.temperature_anomalies(_decoded(spark, root), 2.0)


def top_cities_by_temp(spark: SparkSession, root: str) -> DataFrame:
    return w.top_cities(_decoded(spark, root), 10)


def top_cities_by_metric(spark: SparkSession, root: str) -> DataFrame:
    """The ten leading cities for temperature and for humidity."""
    return w.top_cities_by_metric(_decoded(spark, root))


def sliding_city_stats(spark: SparkSession, root: str) -> DataFrame:
    return w.sliding_city_stats(_decoded(spark, root))


def weather_stream_windows(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic and store each finished sliding window once, with late messages
    cut by the watermark they met on arrival; returns the stored windows."""
    prepare_session(spark)
    store = StreamStore(run_dir(spark, "stream-windows"))
    stored = run_arrival_windows(spark, read_event_stream(spark, topic_files(root)), store)
    return stored.drop("processed_at")


def finished_windows_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The same finished windows recomputed in batch from the recorded topic."""
    return arrival_cut_windows(_decoded(spark, root))


def live_weather_stats(spark: SparkSession, root: str) -> DataFrame:
    """Read the whole topic as a stream and keep the complete-mode running totals."""
    prepare_session(spark)
    base = run_dir(spark, "live-stats")
    return live.run_live_stats(spark, read_event_stream(spark, topic_files(root)),
                               f"{base}/stats", f"{base}/_checkpoint")


def weather_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming ingest over the whole recorded topic; return the stored readings."""
    prepare_session(spark)
    store = StreamStore(run_dir(spark, "stream-ingest"))
    run_ingest(spark, read_event_stream(spark, topic_files(root)), store)
    return stored_readings(spark, store)


def stream_undecodable_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that the streaming ingest sets aside, for inspection and replay."""
    prepare_session(spark)
    store = StreamStore(run_dir(spark, "stream-undecodable"))
    run_ingest(spark, read_event_stream(spark, topic_files(root)), store, monitor=False)
    return set_aside(spark, store)


def weather_stream_consumer(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole topic consumer; return the rows of both stored tables."""
    prepare_session(spark)
    store = StreamStore(run_dir(spark, "stream-consumer"))
    tables = run_weather_consumer(spark, read_event_stream(spark, topic_files(root)), store)
    readings = tables["readings"].select(F.lit("streaming_weather").alias("table_name"), "*")
    windows = tables["windows"].select(F.lit("city_analytics").alias("table_name"), "*")
    both = readings.unionByName(windows, allowMissingColumns=True)
    return both.select(*[c for c in both.columns if c != "processed_at"], "processed_at")


def temperature_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic and publish the messages far from their city's mean so far."""
    prepare_session(spark)
    return run_temperature_alerts(spark, read_event_stream(spark, topic_files(root)), run_dir(spark, "alerts"))


def silent_city_watchdog(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic and report each time a city was silent for over six hours."""
    prepare_session(spark)
    return run_silence_watchdog(spark, read_event_stream(spark, topic_files(root)), run_dir(spark, "silences"))


def weather_source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Compare, per city and UTC day, what the batch job and the streaming ingest stored."""
    prepare_session(spark)
    store = StreamStore(run_dir(spark, "stream-reconciled"))
    run_ingest(spark, read_event_stream(spark, topic_files(root)), store, monitor=False)
    polled, streamed = (side.select("city", F.col("utc_timestamp").alias("at"), "temp", "humidity")
                        for side in (_readings(spark, root), stored_readings(spark, store)))
    return reconcile_readings(polled, streamed)


def publish_readings(spark: SparkSession, root: str) -> DataFrame:
    """Publish stored readings as keyed JSON messages into a topic-shaped folder."""
    path = run_dir(spark, "published")
    publish_to_folder(encode_events(_readings(spark, root)), path)
    return spark.read.parquet(path).select(F.col("key").cast("string").alias("key"),
                                           F.col("value").cast("string").alias("value"))
