"""Cleaning and profiling jobs over the people export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import people as p
from stratus.operators import stats
from stratus.session import run_dir, prepare_session
from stratus.schemas import TABLES
from stratus.sources.catalog import bulk_load
from stratus.sources.files import csv_scan, parquet_roundtrip
from stratus.sources.tables import read_table

AS_OF = dt.date(2025, 1, 1)


def _people(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, "people")


def clean_people(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Drop incomplete rows, derive age and band, keep positive salaries, write sorted Parquet.

    The sort is a range-partitioned global sort, so the written files follow salary order
    and each file's min/max statistics let later salary filters skip files.
    """
    kept = p.drop_nulls_above(_people(spark, root), ["date_of_birth", "salary", "job_title"],
                              "salary", 0)
    banded = (p.with_age(kept, as_of)
              .select("person_id", "first_name", "last_name", "job_title", "salary", "age",
                      p.age_band("age").alias("age_band")))
    return parquet_roundtrip(banded.orderBy("salary"), run_dir(spark, "clean-people"))


def people_over_age(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                    years: int = 50) -> DataFrame:
    return p.older_than(_people(spark, root), as_of, years).select(
        "person_id", "first_name", "last_name", "date_of_birth", "age")


def people_age_bands(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    aged = p.with_age(_people(spark, root), as_of)
    return aged.select("person_id", "age", p.age_band("age").alias("age_band"))


def shared_birthdays(spark: SparkSession, root: str) -> DataFrame:
    return p.shared_birthdays(_people(spark, root))


def people_per_job(spark: SparkSession, root: str) -> DataFrame:
    return p.count_by(_people(spark, root), ["job_title"]).orderBy(F.col("people").desc())


def mean_salary_by_job(spark: SparkSession, root: str) -> DataFrame:
    return p.mean_by(_people(spark, root), "job_title", "salary", "avg_salary")


def lowest_salaries(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    people = _people(spark, root).where(F.col("salary").isNotNull())
    return p.sort_limit(people, [F.col("salary").asc(), F.col("person_id").asc()], n).select(
        "person_id", "first_name", "last_name", "salary")


def people_profile(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe(_people(spark, root))


def salary_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    return stats.histogram(_people(spark, root), "salary", bins)


def load_people_exports(spark: SparkSession, first: str, later: str) -> DataFrame:
    """Load two CSV exports of the people table into a new stored table and return it.

    The first replaces what the table holds, the later one is appended.  Columns have the
    types of the people table, so numbers kept as text stay text; values are stored as
    exported, and a person exported twice under two ids is two rows.
    """
    prepare_session(spark)
    table = run_dir(spark, "people")
    for path, mode in ((first, "overwrite"), (later, "append")):
        bulk_load(csv_scan(spark, path, TABLES["people"], lineSep="\n"), table, mode)
    return spark.read.parquet(table)
