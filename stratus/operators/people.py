"""Cleaning and profiling of person records: ages, bands, completeness filters, groupings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import age_years, full_name


def age_band(age) -> Column:
    """'Child' below 18, 'Adult' 18 to 60 inclusive, 'Senior' above 60, else 'Unknown'."""
    a = F.col(age) if isinstance(age, str) else age
    return (F.when(a < 18, "Child").when(a <= 60, "Adult").when(a > 60, "Senior")
            .otherwise("Unknown"))


def with_age(df: DataFrame, as_of: dt.date, dob: str = "date_of_birth") -> DataFrame:
    return df.withColumn("age", age_years(dob, F.lit(as_of)))


def drop_nulls_above(df: DataFrame, required: Sequence[str], col: str,
                     threshold: float) -> DataFrame:
    """Drop rows with a NULL in any ``required`` column, then keep ``col > threshold``."""
    return df.dropna(subset=list(required)).where(F.col(col) > F.lit(threshold))


def older_than(df: DataFrame, as_of: dt.date, years: int = 50,
               dob: str = "date_of_birth") -> DataFrame:
    """Rows whose completed age at ``as_of`` is strictly above ``years``."""
    return with_age(df.where(F.col(dob).isNotNull()), as_of, dob).where(F.col("age") > years)


def shared_birthdays(people: DataFrame, dob: str = "date_of_birth") -> DataFrame:
    """Birth dates held by at least two rows, with the count and sorted full names.

    Replaces a self-join on the date with one grouping; names that are NULL (a
    NULL first or last name) are left out of the list but counted.
    """
    name = full_name("first_name", "last_name")
    return (people.where(F.col(dob).isNotNull())
            .groupBy(dob)
            .agg(F.count(F.lit(1)).alias("cnt"), F.sort_array(F.collect_list(name)).alias("names"))
            .where(F.col("cnt") > 1))


def count_by(df: DataFrame, keys: Sequence[str], where: Column | None = None,
             name: str = "people") -> DataFrame:
    """Row count per key (NULL keys form their own group), optionally filtered first."""
    src = df.where(where) if where is not None else df
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Mean of ``col`` per key and the group's row count."""
    return df.groupBy(key).agg(F.avg(col).alias(name), F.count(F.lit(1)).alias("people"))


def sum_by(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.sum(col).alias(name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


def sort_limit(df: DataFrame, by: Sequence[Column], n: int | None = None) -> DataFrame:
    """Total order with explicit NULL placement, optionally the first ``n`` rows (top-k)."""
    out = df.orderBy(*by)
    return out.limit(n) if n is not None else out
