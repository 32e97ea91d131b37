"""Film-rental reporting jobs over a folder of stored shop tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import email_is_well_shaped, map_lookup
from stratus.operators import maintenance as m
from stratus.operators import rentals as r
from stratus.operators import stock
from stratus.operators.accounts import linked_accounts
from stratus.schemas import RENTAL_TABLES, TABLES
from stratus.session import run_dir, prepare_session
from stratus.sources import catalog
from stratus.sources import files
from stratus.sources.tables import read_table, read_tables

GENRES = ("Action", "Comedy", "Drama", "Horror", "Western")
PROBE = (dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 8))
SPEND_COLUMNS = ("rental_id", "category_id", "film_title", "category_name", "customer_name",
                 "rental_date", "total_amount_paid")
EXPORT_COLUMNS = ("film_title", "category_name", "customer_name", "rental_date", "total_amount_paid")
EXPORT_SCHEMA = T.StructType([
    T.StructField("film_title", T.StringType()), T.StructField("category_name", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("rental_date", T.TimestampNTZType()),
    T.StructField("total_amount_paid", T.DecimalType(18, 2))])


def _tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    prepare_session(spark)
    return read_tables(spark, root, names)


def _detail(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "rental", "inventory", "film", "film_category", "category")
    return r.rental_detail(t["rental"], t["inventory"], t["film"], t["film_category"], t["category"])


def _spend(spark: SparkSession, root: str) -> DataFrame:
    return r.customer_film_spend(_tables(spark, root, *RENTAL_TABLES))


def rental_detail(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per rental and category of its film."""
    return _detail(spark, root)


def customer_film_spend(spark: SparkSession, root: str) -> DataFrame:
    """Rental rows with title, category, customer name and the pair's payment total."""
    return _spend(spark, root).select(*SPEND_COLUMNS)


def customer_film_spend_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the spend report as ordered CSV and return it read back with its schema."""
    path = run_dir(spark, "spend-export")
    ordered = _spend(spark, root).orderBy("film_title", "last_name", "rental_date")
    files.csv_export(ordered.select(*EXPORT_COLUMNS), path)
    return files.csv_scan(spark, path, EXPORT_SCHEMA)


def revenue_by_store(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "payment", "rental", "inventory", "store")
    return r.revenue_by_store(t["payment"], t["rental"], t["inventory"], t["store"])


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer payment count and total, stored as a summary table (full refresh)."""
    t = _tables(spark, root, "rental_customer", "payment")
    path = run_dir(spark, "order-summary")
    return m.refresh_summary(r.order_summary(t["rental_customer"], t["payment"]), path)


def above_category_average(spark: SparkSession, root: str, category: str = "Action") -> DataFrame:
    return r.above_category_average(_spend(spark, root), category)


def rentals_per_month(spark: SparkSession, root: str) -> DataFrame:
    return r.rentals_per_month(_tables(spark, root, "rental")["rental"])


def rentals_per_weekday(spark: SparkSession, root: str) -> DataFrame:
    return r.rentals_per_weekday(_tables(spark, root, "rental")["rental"])


def rentals_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return r.rentals_per_hour(_tables(spark, root, "rental")["rental"])


def category_share(spark: SparkSession, root: str) -> DataFrame:
    return r.category_share(_detail(spark, root))


def rentals_overlapping_period(spark: SparkSession, root: str, start: dt.datetime = PROBE[0],
                               end: dt.datetime = PROBE[1]) -> DataFrame:
    return r.rentals_overlapping(_tables(spark, root, "rental")["rental"], start, end)


def unique_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    """Case-insensitive unique emails: the smallest customer id keeps an address."""
    c = _tables(spark, root, "rental_customer")["rental_customer"]
    return m.unique_ignore_case(c.select("customer_id", "email"), "email", "customer_id")


def invalid_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    c = _tables(spark, root, "rental_customer")["rental_customer"]
    return (c.where(F.col("email").isNotNull() & ~email_is_well_shaped("email"))
            .select("customer_id", "email"))


def customer_preference_lookup(spark: SparkSession, root: str, key: str = "theme") -> DataFrame:
    c = _tables(spark, root, "rental_customer")["rental_customer"]
    return c.select("customer_id", map_lookup("preferences", key).alias("value"))


def rental_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rental and payment rows breaking not-null, primary-key or foreign-key rules."""
    t = _tables(spark, root, "rental", "payment", "rental_customer", "inventory")
    rental_bad = m.constraint_violations(
        t["rental"], "rental_id", not_null=["rental_date", "inventory_id", "customer_id"],
        unique=["rental_id"], references={"inventory_id": (t["inventory"], "inventory_id"),
                                          "customer_id": (t["rental_customer"], "customer_id")})
    payment_bad = m.constraint_violations(
        t["payment"], "payment_id", not_null=["customer_id", "amount", "payment_date"],
        unique=["payment_id"], references={"rental_id": (t["rental"], "rental_id"),
                                           "customer_id": (t["rental_customer"], "customer_id")})
    return (rental_bad.select(F.lit("rental").alias("table_name"), "row_id", "rule")
            .unionByName(payment_bad.select(F.lit("payment").alias("table_name"), "row_id", "rule")))


def load_rental_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register the shop schema in the catalog, then discover and count its tables."""
    prepare_session(spark)
    database = "rental_" + uuid.uuid4().hex[:12]
    catalog.ensure_tables(spark, database, {n: TABLES[n] for n in RENTAL_TABLES}, root,
                          location=run_dir(spark, "rental-db"))
    return catalog.table_row_counts(catalog.load_database(spark, database))


def film_note_update(spark: SparkSession, root: str) -> DataFrame:
    """Add a nullable ``note`` column set to 'restricted' for NC-17 films; rewrite the table."""
    film = _tables(spark, root, "film")["film"]
    updated = m.update_where(film, "note", F.col("rating") == F.lit("NC-17"), "restricted",
                             T.StringType())
    path = run_dir(spark, "film-note")
    updated.write.parquet(path)
    return spark.read.parquet(path).select("film_id", "rating", "note")


def film_description_word_count(spark: SparkSession, root: str) -> DataFrame:
    return r.word_count(_tables(spark, root, "film")["film"], "description")


def payment_total_by_staff(spark: SparkSession, root: str) -> DataFrame:
    p = _tables(spark, root, "payment")["payment"]
    return p.groupBy("staff_id").agg(F.sum("amount").cast(r.MONEY).alias("total_amount"),
                                     F.count(F.lit(1)).alias("payments"))


def genre_trends(spark: SparkSession, root: str) -> DataFrame:
    return r.genre_trends(_detail(spark, root), GENRES)


def avg_rental_duration(spark: SparkSession, root: str) -> DataFrame:
    return r.avg_rental_duration(_detail(spark, root))


def customers_per_category(spark: SparkSession, root: str) -> DataFrame:
    return r.customers_per_category(_spend(spark, root))


def revenue_buckets(spark: SparkSession, root: str) -> DataFrame:
    return r.revenue_buckets(_spend(spark, root))


def top_customers_per_country(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "payment", "rental", "rental_customer", "store")
    return r.top_customers_per_country(t["payment"], t["rental"], t["rental_customer"], t["store"])


def top_films_by_rentals(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "rental", "inventory", "film")
    return r.top_films_by_rentals(t["rental"], t["inventory"], t["film"])


def top_films_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return r.top_films_by_revenue(_spend(spark, root))


def top_customers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "payment", "rental_customer")
    return r.top_customers_by_spend(t["payment"], t["rental_customer"])


def top_customers_by_rentals(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "rental", "rental_customer")
    return r.top_customers_by_rentals(t["rental"], t["rental_customer"])


def rentals_month_year_pivot(spark: SparkSession, root: str) -> DataFrame:
    return r.rentals_month_year_pivot(_tables(spark, root, "rental")["rental"])


def customer_contacts(spark: SparkSession, root: str) -> DataFrame:
    return r.customer_contacts(read_table(spark, root, "rental_customer"))


def film_revenue_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per film title, each payment counted once however often the film was rented."""
    t = _tables(spark, root, "payment", "rental", "inventory", "film")
    return r.film_revenue(t["payment"], t["rental"], t["inventory"], t["film"])


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new customers that rent again in every later month."""
    return r.customer_retention(_tables(spark, root, "rental")["rental"])


def films_rented_together(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations: for each film the five others that its customers rented most."""
    t = _tables(spark, root, "rental", "inventory", "film")
    return r.films_rented_together(t["rental"], t["inventory"], t["film"])


def peak_stock_use(spark: SparkSession, root: str) -> DataFrame:
    """Per film and store, the most rentals at the same time against the copies owned."""
    t = _tables(spark, root, "inventory", "rental")
    return stock.peak_stock_use(t["inventory"], t["rental"])


def linked_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts that share an address or paid for each other's rentals."""
    t = _tables(spark, root, "rental_customer", "rental", "payment")
    return linked_accounts(t["rental_customer"], t["rental"], t["payment"])
