"""Streaming: late data against the watermark, first-arrival ingest, restarts, live totals.

Messages here are made up for the test; each is written as its own file so a
file-source stream with one file per trigger sees exactly one message per batch.
"""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from stratus.schemas import TABLES
from stratus.streaming.decode import decode_events, read_event_stream
from stratus.streaming.live import run_live_stats

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def _msg(i, city, minutes, temp, arrive_min, partition=0, raw=None):
    ts = (T0 + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")
    value = raw if raw is not None else json.dumps(
        {"city": city, "country": "IN", "lat": 1.0, "lon": 2.0, "temp": temp, "humidity": 50,
         "weather_desc": "clear sky", "utc_timestamp": ts, "local_timestamp": ts,
         "dt": 0, "timezone_offset": 0})
    arrival = (T0 + dt.timedelta(minutes=arrive_min)).replace(tzinfo=dt.timezone.utc)
    return ((city or "").encode(), value.encode(), "weather-data", partition, i, arrival)


MESSAGES = [
    _msg(0, "A", 0.5, 20.0, 1), _msg(1, "B", 1.2, 25.0, 2), _msg(2, "A", 3.0, 21.0, 4),
    _msg(3, "A", 30.0, 22.0, 31), _msg(4, "A", 2.5, 99.0, 32),        # late by far
    _msg(5, "B", 26.0, 24.0, 33), _msg(6, "A", 0.5, 20.0, 34),          # replay of 0
    _msg(7, "A", 31.0, 23.0, 35), _msg(8, None, 31.5, 1.0, 36),
    _msg(9, "B", 22.5, 26.0, 37), _msg(10, "X", 0, 0, 38, raw="{not json"),
    _msg(11, "A", 45.0, 19.0, 46), _msg(12, "B", 44.0, 18.0, 47),
]


def _source(spark, messages):
    folder = tempfile.mkdtemp(prefix="stratus-topic-")
    df = spark.createDataFrame(messages, TABLES["weather_messages"])
    for i, row in enumerate(messages):
        part = os.path.join(folder, f"m{i:04d}")
        spark.createDataFrame([row], TABLES["weather_messages"]).coalesce(1).write.parquet(part)
        for base, _, names in os.walk(part):
            for n in names:
                os.utime(os.path.join(base, n), (1_700_000_000 + i, 1_700_000_000 + i))
    return folder, df


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_live_stats_single_final_row(spark):
    folder, batch = _source(spark, MESSAGES)
    base = tempfile.mkdtemp(prefix="stratus-live-")
    out = run_live_stats(spark, read_event_stream(spark, f"{folder}/*", max_files_per_trigger=4),
                         f"{base}/stats", f"{base}/ckpt").collect()
    assert len(out) == 1 and out[0].record_count == len(MESSAGES)
    temps = [r.temp for r in decode_events(batch).collect() if r.temp is not None]
    assert abs(out[0].avg_temp - sum(temps) / len(temps)) < 1e-9


def test_published_messages_decode_back_to_the_readings(spark, root):
    from stratus.operators import weather as w
    from stratus.sources.tables import read_table
    from stratus.streaming.publish import encode_events
    readings = w.readings(read_table(spark, root, "weather_polls"))
    msgs = encode_events(readings).select("key", "value", F.lit(0).alias("partition"),
                                          F.lit(0).cast("long").alias("offset"),
                                          F.current_timestamp().alias("timestamp"))
    back = decode_events(msgs).select(
        "city", "country", "lat", "lon", "temp", "humidity", "weather_desc",
        F.col("event_time").alias("utc_timestamp"), F.col("local_time").alias("local_timestamp"))
    want = readings.select("city", "country", "lat", "lon", "temp", "humidity", "weather_desc",
                           "utc_timestamp", "local_timestamp")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    keys = [json.loads(r.value) for r in msgs.limit(5).collect()]
    assert all(len(k) == 11 for k in keys)


def test_stream_dedupe_within_watermark(spark):
    from stratus.streaming.live import dedupe_events
    folder, _ = _source(spark, MESSAGES)
    stream = decode_events(read_event_stream(spark, f"{folder}/*", max_files_per_trigger=1))
    query = (dedupe_events(stream, "15 minutes").writeStream.format("memory")
             .queryName("dedupe_test").option("checkpointLocation",
                                              tempfile.mkdtemp(prefix="stratus-dd-"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    rows = spark.sql("SELECT city, event_time, offset FROM dedupe_test").collect()
    keys = [(r.city, r.event_time) for r in rows]
    assert len(keys) == len(set(keys))
    assert 6 not in {r.offset for r in rows}          # the replay of message 0
    assert all(r.city is not None for r in rows)


def test_sliding_windows_fold_messages_before_they_go_to_every_window(spark):
    from stratus.operators.weather import sliding_city_stats
    at = [dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s) for s in (0, 15, 29, 30, 75, 200)]
    rows = [("A", None, float(k), k if k else None, t) for k, t in enumerate(at)]
    events = spark.createDataFrame(rows, "city string, country string, temp double, humidity int, event_time timestamp")
    for size, slide in ((300, 60), (90, 60), (75, 30)):
        found = sliding_city_stats(events, f"{size} seconds", f"{slide} seconds")
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Expand") < plan.rindex("Aggregate")
        expected = {}
        for _, _, temp, humidity, t in rows:
            start = int(t.timestamp()) // slide * slide
            while start > t.timestamp() - size:
                expected.setdefault(start, []).append((temp, humidity, t))
                start -= slide
        got = {int(r.window_start.timestamp()): r for r in found.collect()}
        assert got.keys() == expected.keys()
        for start, held in expected.items():
            temps, damp = [h[0] for h in held], [h[1] for h in held if h[1] is not None]
            r = got[start]
            assert (r.avg_temp, r.max_temp, r.min_temp, r.record_count) == (sum(temps) / len(temps), max(temps), min(temps), len(held))
            assert r.avg_humidity == (sum(damp) / len(damp) if damp else None)
            assert r.last_updated.timestamp() == max(h[2] for h in held).timestamp()


def _expected_alerts(messages, threshold=2.0):
    import statistics
    history, seen, out = {}, set(), []
    for _, value, _, partition, offset, _ in sorted(messages, key=lambda m: (m[4], m[3])):
        try:
            m = json.loads(value)
        except ValueError:
            continue
        if m["city"] is None or (m["city"], m["utc_timestamp"]) in seen:
            continue
        seen.add((m["city"], m["utc_timestamp"]))
        past = history.setdefault(m["city"], [])
        if len(past) > 1 and len(set(past)) > 1:
            mean, std = statistics.mean(past), statistics.stdev(past)
            if abs(m["temp"] - mean) / std > threshold:
                out.append((partition, offset, m["city"], round(mean, 6), round(std, 6)))
        past.append(m["temp"])
    return sorted(out)


def test_alerts_do_not_depend_on_batches_or_restarts(spark, monkeypatch):
    """Made-up temperatures of three cities, one of them always the same."""
    import random

    from stratus.streaming import alerts
    monkeypatch.setattr(alerts, "STRETCH", 7)
    rng = random.Random(3)
    messages = [_msg(i, rng.choice("AAAB"), rng.randint(0, 80), round(rng.gauss(20, 2) + 15 * (rng.random() < 0.1), 2), i)
                for i in range(60)] + [_msg(60 + i, "C", i, 5.5, 60 + i) for i in range(5)] + [
        _msg(70, "C", 9, 5.6, 70), _msg(71, "X", 0, 0, 71, raw="{not json")]
    expected = _expected_alerts(messages)
    assert len(expected) > 3
    for sizes in ((72,), (9, 30, 33)):
        folder, topic, at = tempfile.mkdtemp(prefix="stratus-alerts-"), tempfile.mkdtemp(prefix="stratus-t-"), 0
        for k, size in enumerate(sizes):
            spark.createDataFrame(messages[at:at + size], TABLES["weather_messages"]).write.parquet(f"{topic}/{k}")
            at += size
            found = alerts.run_temperature_alerts(spark, read_event_stream(spark, f"{topic}/*"), folder)
        assert sorted((r.partition, r.offset, r.city, round(r.mean_temp, 6), round(r.std_temp, 6))
                      for r in found.collect()) == expected
        alerts.alert_batch(spark.createDataFrame(messages[-size:], TABLES["weather_messages"]), len(sizes) - 1, folder)
        assert spark.read.parquet(f"{folder}/alerts").count() == len(expected)


def test_top_cities_by_metric_ranks_each_metric(spark):
    from stratus.operators.weather import top_cities_by_metric
    rows = [("A", "IN", 20.0, 50), ("A", "IN", 30.0, None), ("B", None, 25.0, 90), ("B", "IN", 25.0, None), (None, "X", 99.0, 99)]
    events = spark.createDataFrame([(*row, T0) for row in rows] + [("C", "X", 99.0, 99, None)],
                                   "city string, country string, temp double, humidity int, event_time timestamp")
    assert [tuple(r) for r in top_cities_by_metric(events, n=2).orderBy("metric", "rank").collect()] == [
        ("humidity", 1, "B", None, 90.0), ("humidity", 2, "A", "IN", 50.0), ("temp", 1, "A", "IN", 25.0), ("temp", 2, "B", "IN", 25.0)]
