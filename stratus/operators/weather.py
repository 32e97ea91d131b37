"""Weather operators: API payloads to readings, daily and per-city rollups, stream statistics.

Readings are keyed by (city, utc_timestamp, local_timestamp).  Aggregations group on
the city name (cities sharing a name are one city) and run as partial plus final
aggregates, so a busy station is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import local_wall_clock, round_half_away, temperature_celsius, utc_instant
from stratus.functions.json import with_parsed_json
from stratus.operators.keys import first_per_key
from stratus.schemas import READING_COLUMNS, WEATHER_PAYLOAD

READING_KEY = ("city", "utc_timestamp", "local_timestamp")
# Fields a poll must yield to become a reading.
REQUIRED_FIELDS = ("temp", "humidity", "weather_desc", "country", "dt", "timezone_offset")


def flatten_observations(polls: DataFrame) -> DataFrame:
    """Parse each poll's payload into reading fields and flag polls that give no reading.

    One row per poll.  Absent, null or mistyped fields are NULL; a NULL or
    non-JSON payload gives NULL everywhere.  ``rejected`` is true for a non-200
    (or missing) status or when any required field is NULL.
    """
    p = F.col("_p")
    parsed = with_parsed_json(polls, "payload", WEATHER_PAYLOAD, "_p").select(
        "poll_id", "city", "city_id", "requested_lat", "requested_lon", "requested_at", "status",
        temperature_celsius(p["main"]["temp"], F.col("units")).alias("temp"),
        p["main"]["humidity"].alias("humidity"),
        F.get(p["weather"], 0)["description"].alias("weather_desc"),
        p["sys"]["country"].alias("country"),
        p["dt"].alias("dt"),
        p["timezone"].alias("timezone_offset"),
    )
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    for f in REQUIRED_FIELDS:
        ok = ok & F.col(f).isNotNull()
    return parsed.select(
        "*",
        utc_instant("dt").alias("utc_timestamp"),
        local_wall_clock("dt", "timezone_offset").alias("local_timestamp"),
        (~ok).alias("rejected"),
    )


def accepted_readings(flat: DataFrame) -> DataFrame:
    """Readings of the polls that are not rejected (before deduplication)."""
    return flat.where(~F.col("rejected")).select(
        *READING_COLUMNS[:3],
        F.col("requested_lat").alias("lat"), F.col("requested_lon").alias("lon"),
        *READING_COLUMNS[5:], "requested_at")


def readings(polls: DataFrame) -> DataFrame:
    """Typed readings, first write wins per (city, utc_timestamp, local_timestamp).

    Among polls giving the same key the earliest ``requested_at`` (then smallest
    ``poll_id``) is kept whole, so re-polls and replays never overwrite a reading.
    """
    return readings_from_flat(flatten_observations(polls))


def readings_from_flat(flat: DataFrame) -> DataFrame:
    """``readings`` from already flattened polls."""
    first = first_per_key(accepted_readings(flat), READING_KEY, ["requested_at", "poll_id"])
    return first.select(*READING_COLUMNS)


def daily_rollup(readings_df: DataFrame) -> DataFrame:
    """Per city and *local* calendar day: high, low, mean humidity and the greatest country."""
    return (readings_df
            .groupBy("city", F.to_date("local_timestamp").alias("date"))
            .agg(F.max("temp").alias("max_temp"), F.min("temp").alias("min_temp"),
                 F.avg("humidity").alias("avg_humidity"), F.max("country").alias("country")))


def city_rollup(daily: DataFrame) -> DataFrame:
    """Per city: unweighted means of the daily rows (each day weighs the same)."""
    return (daily.groupBy("city")
            .agg(F.max("country").alias("country"),
                 F.avg("max_temp").alias("avg_max_temp"), F.avg("min_temp").alias("avg_min_temp"),
                 F.avg("avg_humidity").alias("avg_humidity")))


def daily_means(readings_df: DataFrame) -> DataFrame:
    """Per city and *UTC* day: rounded mean temperature and humidity, and the reading count."""
    return (readings_df
            .groupBy("city", F.to_date("utc_timestamp").alias("day"))
            .agg(round_half_away(F.avg("temp")).alias("Avg_temperature"),
                 round_half_away(F.avg("humidity")).alias("Avg_Humidity"),
                 F.count(F.lit(1)).cast("int").alias("Hourly_count")))


def city_means(daily_means_df: DataFrame) -> DataFrame:
    """Per city: rounded means of the (already rounded) daily means and the number of days.

    Hundredths are summed as whole numbers, so a mean halfway between two results rounds
    the same way in whatever order the days arrive.
    """
    def mean(column):
        return F.sum(F.rint(F.col(column) * 100)) / F.nullif(F.count(column) * 100, F.lit(0))

    return (daily_means_df.groupBy("city")
            .agg(round_half_away(mean("Avg_temperature")).alias("global_avg_temp"),
                 round_half_away(mean("Avg_Humidity")).alias("global_avg_humidity"),
                 F.count(F.lit(1)).alias("days_observed")))


def most_common_condition(readings_df: DataFrame) -> DataFrame:
    """Per city, the most frequent description; ties go to the smallest in code point order.

    Counts per (city, description) first (a partial aggregate), then picks the
    best row per city from that small table by (count descending, description).
    """
    counts = readings_df.groupBy("city", "weather_desc").agg(F.count(F.lit(1)).alias("readings"))
    best = first_per_key(counts, ["city"], [-F.col("readings"), F.col("weather_desc")])
    return best.select("city", "weather_desc", "readings")


def day_night_average(readings_df: DataFrame) -> DataFrame:
    """Per city, mean temperature in local daytime (hours 6 to 17) and at night."""
    period = F.when(F.hour("local_timestamp").between(6, 17), "Day").otherwise("Night")
    return (readings_df.groupBy("city", period.alias("period"))
            .agg(F.avg("temp").alias("avg_temp"), F.count(F.lit(1)).alias("readings")))


def city_series(daily: DataFrame, city: str) -> DataFrame:
    """One city's daily high and low series (exact name match)."""
    return daily.where(F.col("city") == F.lit(city)).select("date", "max_temp", "min_temp")


def city_catalog(city_list: DataFrame, country: str = "IN") -> DataFrame:
    """One country's cities flattened to city, id, lon, lat, country (one row per id)."""
    return (city_list.where(F.col("country") == F.lit(country))
            .select(F.col("name").alias("city"), "id", F.col("coord.lon").alias("lon"),
                    F.col("coord.lat").alias("lat"), "country"))


def latest_per_city(readings_df: DataFrame) -> DataFrame:
    """The newest reading of each city (utc, then local time, then poll id)."""
    return first_per_key(readings_df, ["city"], ["utc_timestamp", "local_timestamp", "poll_id"],
                         largest=True)


# ---- statistics over decoded stream messages -------------------------------------------

def window_stats(temp: str = "temp", humidity: str = "humidity",
                 ts: str = "event_time") -> list[Column]:
    """Mean, max and min temperature, mean humidity, count and last event time."""
    return [F.avg(temp).alias("avg_temp"), F.avg(humidity).alias("avg_humidity"),
            F.max(temp).alias("max_temp"), F.min(temp).alias("min_temp"),
            F.count(F.lit(1)).alias("record_count"), F.max(ts).alias("last_updated")]


def city_averages(events: DataFrame) -> DataFrame:
    """Per (city, country): temperature mean/max/min, mean humidity, count, last event time."""
    return (events.where(F.col("event_time").isNotNull())
            .groupBy("city", "country").agg(*window_stats()))


def hourly_trends(events: DataFrame) -> DataFrame:
    """Per UTC hour of day: mean temperature, mean humidity and message count."""
    return (events.where(F.col("event_time").isNotNull())
            .groupBy(F.hour("event_time").alias("hour"))
            .agg(F.avg("temp").alias("avg_temp_by_hour"),
                 F.avg("humidity").alias("avg_humidity_by_hour"),
                 F.count(F.lit(1)).alias("records_per_hour")))


def sliding_city_stats(events: DataFrame, size: str = "5 minutes",
                       slide: str = "1 minute") -> DataFrame:
    """Sliding-window statistics per (window, city, country); each message is in size/slide windows.

    Messages that lie in the same windows are folded first, and only their totals go to
    every window, so that a task does not hold each message size/slide times.
    """
    at, length, step = (F.unix_micros(t) for t in (
        F.col("event_time"), *(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {i}") for i in (size, slide))))
    folded = (events.where(F.col("event_time").isNotNull())
              .groupBy((at - F.pmod(at, step)).alias("_last"), (at - F.pmod(at - length, step)).alias("_first"), "city", "country")
              .agg(F.sum("temp").alias("temp"), F.count("temp").alias("temps"), F.sum("humidity").alias("humidity"),
                   F.count("humidity").alias("humidities"), F.max("temp").alias("max_temp"), F.min("temp").alias("min_temp"),
                   F.count(F.lit(1)).alias("n"), F.max("event_time").alias("event_time")))
    return (folded.groupBy(F.window("event_time", size, slide).alias("w"), "city", "country")
            .agg(F.try_divide(F.sum("temp"), F.sum("temps")).alias("avg_temp"),
                 F.try_divide(F.sum("humidity"), F.sum("humidities")).alias("avg_humidity"),
                 F.max("max_temp").alias("max_temp"), F.min("min_temp").alias("min_temp"),
                 F.sum("n").alias("record_count"), F.max("event_time").alias("last_updated"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "city", "country", "avg_temp", "avg_humidity", "max_temp", "min_temp",
                    "record_count", "last_updated"))


def temperature_anomalies(events: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Messages more than ``threshold`` sample standard deviations from their city's mean.

    The per-city statistics are a partial aggregate joined back null-safely on city
    (the decoded rows are checkpointed so the second pass does not decode again);
    a zero or undefined deviation gives a NULL z-score, which never qualifies.
    """
    valid = (events.where(F.col("event_time").isNotNull() & F.col("temp").isNotNull())
             .select("partition", "offset", "city", "country", "temp", "event_time").checkpoint())
    stats = (valid.groupBy(F.col("city").alias("_city"))
             .agg(F.avg("temp").alias("mean_temp"), F.stddev_samp("temp").alias("std_temp")))
    joined = valid.join(stats, valid["city"].eqNullSafe(stats["_city"]), "inner")
    z = F.when(F.col("std_temp") != 0, (F.col("temp") - F.col("mean_temp")) / F.col("std_temp"))
    return (joined.select("partition", "offset", "city", "country", "temp", "event_time",
                          "mean_temp", "std_temp", z.alias("temp_zscore"))
            .where(F.abs("temp_zscore") > F.lit(threshold)))


def top_cities(events: DataFrame, n: int = 10, metric: str = "temp") -> DataFrame:
    """The ``n`` (city, country) pairs with the highest mean of ``metric``; ties by name."""
    valid = events.where(F.col("event_time").isNotNull() & F.col(metric).isNotNull()
                         & F.col("city").isNotNull())
    average = f"avg_{metric}"
    return (valid.groupBy("city", "country").agg(F.avg(metric).alias(average))
            .orderBy(F.col(average).desc(), F.col("city").asc(), F.col("country").asc_nulls_last())
            .limit(n))


def top_cities_by_metric(events: DataFrame, metrics: Sequence[str] = ("temp", "humidity"), n: int = 10) -> DataFrame:
    """The ``n`` leading (city, country) pairs for each of several metrics, ranked from 1.

    All means come from one pass; messages without city or event time are left out, and a
    pair without any value of a metric is not ranked for it.
    """
    means = (events.where("city is not null and event_time is not null").groupBy("city", "country")
             .agg(*[F.avg(m).alias(m) for m in metrics])
             .select("city", "country", F.inline(F.array(*[
                 F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("avg_value")) for m in metrics])))
             .where("avg_value is not null"))
    order = Window.partitionBy("metric").orderBy(F.desc("avg_value"), "city", F.asc_nulls_last("country"))
    return (means.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("metric", "rank", "city", "country", "avg_value"))


def hourly_series(readings: DataFrame, longest_gap: int = 6) -> DataFrame:
    """Mean temperature and humidity per city and UTC hour, with gaps filled forward.

    An hour without readings repeats the last one before it, for at most ``longest_gap``
    hours and never after a city's last reading; ``readings`` is 0 there.  Readings are
    averaged per hour first, so the window over a city holds its hours only.
    """
    hour = F.floor(F.unix_timestamp("utc_timestamp") / 3600)
    hours = readings.groupBy("city", hour.alias("h")).agg(
        F.avg("temp").alias("temp"), F.avg("humidity").alias("humidity"), F.count("*").alias("readings"))
    missing = F.lead("h").over(Window.partitionBy("city").orderBy("h")) - F.col("h") - 1
    fill = F.least(F.coalesce(missing, F.lit(0)), F.lit(longest_gap)).cast("int")
    return (hours.withColumn("fill", fill).withColumn("k", F.explode(F.sequence(F.lit(0), F.col("fill"))))
            .select("city", F.timestamp_seconds((F.col("h") + F.col("k")) * 3600).alias("hour"), "temp", "humidity",
                    F.when(F.col("k") == 0, F.col("readings")).otherwise(0).alias("readings")))
