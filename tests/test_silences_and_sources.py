"""Silent cities and the comparison of two collectors, on small made-up rows."""

import datetime as dt
import json
import random
import tempfile

from stratus.operators.reconcile import reconcile_readings
from stratus.schemas import TABLES
from stratus.streaming.decode import read_event_stream
from stratus.streaming.silences import LIMIT, run_silence_watchdog, watch_batch

T0 = dt.datetime(2025, 3, 1)


def _message(spark, offset, city, at):
    own = {"topic": "weather", "partition": 0, "offset": offset, "timestamp": at,
           "value": json.dumps({"city": city}).encode()}
    return tuple(own.get(f.name) for f in TABLES["weather_messages"].fields)


def _expected(arrivals):
    clock, out = max(at for _, at in arrivals), set()
    for city in {c for c, _ in arrivals if c is not None}:
        own = sorted({at for c, at in arrivals if c == city})
        out |= {(city, a, b) for a, b in zip(own, own[1:]) if b - a > LIMIT}
        if clock - own[-1] > LIMIT:
            out.add((city, own[-1], None))
    return out


def test_silences_do_not_depend_on_order_batches_or_restarts(spark):
    rng = random.Random(5)
    arrivals = [(rng.choice(["A", "A", "B", "C"]), T0 + dt.timedelta(minutes=30 * rng.randrange(400))) for _ in range(90)]
    arrivals += [("D", T0), ("D", T0 + LIMIT), ("D", T0 + 2 * LIMIT + dt.timedelta(seconds=1)),
                 (None, T0 + dt.timedelta(days=20))]
    for sizes in ([len(arrivals)], [40, 1, len(arrivals) - 41]):
        rng.shuffle(arrivals)
        folder, topic, at = tempfile.mkdtemp(prefix="stratus-silent-"), tempfile.mkdtemp(prefix="stratus-t-"), 0
        for size in sizes:
            rows = [_message(spark, at + k, *arrival) for k, arrival in enumerate(arrivals[at:at + size])]
            part = spark.createDataFrame(rows, TABLES["weather_messages"])
            part.coalesce(1).write.parquet(f"{topic}/{at}")
            at += size
            found = run_silence_watchdog(spark, read_event_stream(spark, f"{topic}/*"), folder)
            assert {tuple(r) for r in found.collect()} == _expected(arrivals[:at])
        watch_batch(part, len(sizes) - 1, folder)  # a batch that runs again changes nothing
        again = spark.read.parquet(f"{folder}/silences/batch_id={len(sizes) - 1}")
        assert {tuple(r) for r in again.collect()} == _expected(arrivals)


def test_reconciliation_counts_each_side_and_shared_times(spark):
    form = "city string, at timestamp, temp double, humidity double"
    hour = dt.timedelta(hours=1)
    polled = spark.createDataFrame([("A", T0, 1.0, 50.0), ("A", T0, 2.0, None), ("A", T0 + hour, 6.0, 70.0),
                                    ("B", T0, None, 1.0)], form)
    streamed = spark.createDataFrame([("A", T0, 5.0, 40.0), ("A", T0 + 30 * hour, 7.0, 10.0), ("a", T0, 0.0, 0.0)], form)
    got = {(r.city, r.day.day): tuple(r)[2:] for r in reconcile_readings(polled, streamed).collect()}
    assert got == {("A", 1): (3, 1, 1, 3.0, 5.0, 60.0, 40.0), ("A", 2): (0, 1, 0, None, 7.0, None, 10.0),
                   ("B", 1): (1, 0, 0, None, None, 1.0, None), ("a", 1): (0, 1, 0, None, 0.0, None, 0.0)}
