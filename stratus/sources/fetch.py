"""Calling the current-weather API once per location, in parallel on the executors.

Locations are spread over ``partitions`` tasks; each task calls an injected
``fetch(lat, lon, units) -> (status, body)`` for its rows with a minimum interval
between calls (a per-task rate limit).  A failure is recorded in that location's
row (``status`` NULL when there was no response) and never fails other locations.
Because retries and recomputation would repeat calls, callers persist the
returned rows once (e.g. append them to the polls table) before using them.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Fetch = Callable[[float, float, str], tuple]

POLL_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()), T.StructField("city", T.StringType()),
    T.StructField("requested_lat", T.DoubleType()), T.StructField("requested_lon", T.DoubleType()),
    T.StructField("units", T.StringType()), T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()), T.StructField("payload", T.StringType()),
    T.StructField("error", T.StringType()),
])


def http_fetch(base_url: str, api_key: str, timeout: float = 10.0) -> Fetch:
    """A fetch that GETs ``base_url?lat=..&lon=..&units=..&appid=<api_key>``.

    The key is passed in by the caller (e.g. from a secret store); none is built in.
    """
    def fetch(lat: float, lon: float, units: str) -> tuple:
        query = urllib.parse.urlencode({"lat": lat, "lon": lon, "units": units, "appid": api_key})
        try:
            with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", "replace") if err.fp else None
            return err.code, body
    return fetch


def fetch_observations(locations: DataFrame, fetch: Fetch, units: str = "metric",
                       partitions: int = 8, min_interval_s: float = 0.0) -> DataFrame:
    """One API call per location row (``id``, ``city``, ``lat``, ``lon``); one poll row each."""

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                wait = min_interval_s - (time.monotonic() - last)
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                at = dt.datetime.now(dt.timezone.utc)
                status, body, error = None, None, None
                try:
                    status, body = fetch(float(row.lat), float(row.lon), units)
                    if status != 200:
                        error = f"HTTPError: {status}"
                except Exception as exc:  # one location's failure stays in its row
                    error = f"{type(exc).__name__}: {exc}"
                out.append((row.id, row.city, row.lat, row.lon, units, at, status, body, error))
            yield pd.DataFrame(out, columns=[f.name for f in POLL_SCHEMA.fields])

    src = locations.select(F.col("id").cast("long"), F.col("city").cast("string"),
                           F.col("lat").cast("double"), F.col("lon").cast("double"))
    return src.repartition(partitions).mapInPandas(call_all, POLL_SCHEMA)
