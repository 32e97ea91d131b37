"""Run reports over the poll log: failures per city and status, and the one-row run summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fetch_errors_by_city(polls: DataFrame) -> DataFrame:
    """Failed calls (status not 200, or no response) per (city, status) with the latest error.

    The latest error is a partial ``max_by`` on (requested_at, poll_id), so a city
    with many failures is combined in every task before the shuffle.
    """
    failed = polls.where(~F.coalesce(F.col("status") == 200, F.lit(False)))
    return (failed.groupBy("city", "status")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.max_by("error", F.struct("requested_at", "poll_id")).alias("last_error")))


def run_summary(flat: DataFrame, readings_df: DataFrame, daily: DataFrame,
                city: DataFrame) -> DataFrame:
    """One row: polls, fetched, failed, rejected, rows per stage and SUCCESS / PARTIAL / FAILED.

    Each stage contributes (stage, rows) rows through ``unionByName``; a final
    grouped-less aggregate turns them into one row without any cross join.
    """
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    polls = flat.agg(F.count(F.lit(1)).alias("polls"), F.count_if(ok).alias("fetched"),
                     F.count_if(~ok).alias("failed"),
                     F.count_if(ok & F.col("rejected")).alias("rejected"))
    stage_rows = (polls.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("stage"), F.col(c).alias("n"))
        for c in ("polls", "fetched", "failed", "rejected")])))
        .unionByName(readings_df.agg(F.lit("readings").alias("stage"), F.count(F.lit(1)).alias("n")))
        .unionByName(daily.agg(F.lit("daily_rows").alias("stage"), F.count(F.lit(1)).alias("n")))
        .unionByName(city.agg(F.lit("city_rows").alias("stage"), F.count(F.lit(1)).alias("n"))))
    names = ("polls", "fetched", "failed", "rejected", "readings", "daily_rows", "city_rows")
    one = stage_rows.agg(*[F.coalesce(F.max(F.when(F.col("stage") == s, F.col("n"))), F.lit(0))
                           .cast("long").alias(s) for s in names])
    status = (F.when(F.col("fetched") == 0, "FAILED")
              .when(F.col("failed") == 0, "SUCCESS").otherwise("PARTIAL_SUCCESS"))
    return one.withColumn("status", status)
