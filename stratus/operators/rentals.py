"""Film-rental reporting: star joins, spend per customer and film, rankings, calendars, pivots.

Dimension tables of the shop (category, film, film_category, inventory, store) have a
fixed size that does not grow with the rental history, so they are broadcast; the
fact tables (rental, payment) and customers are joined with shuffles that adaptive
execution may turn into broadcasts or split when a customer or film is hot.
Aggregates run before joins wherever the result allows it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import duration_days, full_name, ntz_literal
from stratus.operators.predicates import range_overlap

MONEY = "decimal(18,2)"
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def film_dimension(inventory: DataFrame, film: DataFrame, film_category: DataFrame,
                   category: DataFrame) -> DataFrame:
    """One row per (inventory item, category of its film); built from the fixed-size tables."""
    return (inventory.select("inventory_id", "film_id", "store_id")
            .join(film.select("film_id", "title"), "film_id", "inner")
            .join(film_category.select("film_id", "category_id"), "film_id", "inner")
            .join(category.select("category_id", F.col("name").alias("category_name")),
                  "category_id", "inner"))


def rental_detail(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                  film_category: DataFrame, category: DataFrame) -> DataFrame:
    """One wide row per rental and category of its film (inner joins; one broadcast)."""
    dim = F.broadcast(film_dimension(inventory, film, film_category, category))
    return (rental.select("rental_id", "rental_date", "return_date", "customer_id", "inventory_id")
            .join(dim, "inventory_id", "inner")
            .select("rental_id", "rental_date", "return_date", "customer_id", "inventory_id",
                    "store_id", "film_id", "title", "category_id", "category_name"))


def payments_with_film(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payments joined to their rental and the rented item's film (NULL rental ids drop out)."""
    return (payment.select("customer_id", "rental_id", "amount")
            .join(rental.select("rental_id", "inventory_id"), "rental_id", "inner")
            .join(F.broadcast(inventory.select("inventory_id", "film_id", "store_id")),
                  "inventory_id", "inner"))


def customer_film_spend(tables: dict) -> DataFrame:
    """Each rental row with title, category, customer name and the customer's total for the film.

    The total is summed per (payment's customer, film) before it is joined back, so
    it repeats on every rental of that pair.
    """
    spend = (payments_with_film(tables["payment"], tables["rental"], tables["inventory"])
             .groupBy("customer_id", "film_id")
             .agg(F.sum("amount").cast(MONEY).alias("total_amount_paid")))
    detail = rental_detail(tables["rental"], tables["inventory"], tables["film"],
                           tables["film_category"], tables["category"])
    customers = tables["rental_customer"].select("customer_id", "first_name", "last_name")
    return (detail.join(customers, "customer_id", "inner")
            .join(spend, ["customer_id", "film_id"], "inner")
            .select("rental_id", "category_id", F.col("title").alias("film_title"),
                    "category_name", full_name("first_name", "last_name").alias("customer_name"),
                    "rental_date", "total_amount_paid", "last_name"))


def revenue_by_store(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                     store: DataFrame) -> DataFrame:
    """Payment total per store holding the rented item (refunds included)."""
    return (payments_with_film(payment, rental, inventory)
            .join(F.broadcast(store.select("store_id")), "store_id", "inner")
            .groupBy("store_id").agg(F.sum("amount").cast(MONEY).alias("revenue")))


def order_summary(customers: DataFrame, payment: DataFrame) -> DataFrame:
    """Per customer: number and total of payments; 0 and NULL for customers without any.

    Payments are aggregated per customer first, then left-joined to the customers.
    """
    per = (payment.groupBy("customer_id")
           .agg(F.count("payment_id").alias("n"), F.sum("amount").alias("s")))
    return (customers.select("customer_id").join(per, "customer_id", "left")
            .select("customer_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("total_orders"),
                    F.col("s").cast(MONEY).alias("total_spent")))


def above_category_average(spend: DataFrame, category: str = "Action") -> DataFrame:
    """Films of one category whose summed spend exceeds the mean spend row of the category.

    The mean is an uncorrelated scalar subquery evaluated once.
    """
    rows = spend.where(F.col("category_name") == F.lit(category))
    mean_row = rows.agg(F.avg("total_amount_paid")).scalar()
    return (rows.groupBy("film_title", "category_name")
            .agg(F.sum("total_amount_paid").cast(MONEY).alias("revenue"))
            .where(F.col("revenue") > mean_row)
            .orderBy(F.col("revenue").desc()))


def rentals_per_month(rental: DataFrame) -> DataFrame:
    return (rental.groupBy(F.date_format("rental_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("rentals")).orderBy("month"))


def rentals_per_weekday(rental: DataFrame) -> DataFrame:
    """Exactly seven rows, Monday (1) to Sunday (7), 0 for a weekday without rentals."""
    spark = rental.sparkSession
    days = spark.createDataFrame([(i + 1, d) for i, d in enumerate(WEEKDAYS)],
                                 "day_number int, day_name string")
    counts = (rental.groupBy((F.weekday("rental_date") + 1).cast("int").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("rentals")))
    return (days.join(counts, "day_number", "left")
            .select("day_number", "day_name",
                    F.coalesce(F.col("rentals"), F.lit(0)).cast("long").alias("rentals"))
            .orderBy("day_number"))


def rentals_per_hour(rental: DataFrame) -> DataFrame:
    return (rental.groupBy(F.hour("rental_date").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rentals")))


def category_share(detail: DataFrame) -> DataFrame:
    """Rentals per category and the percentage of all rental-category rows.

    The total comes from a window over the 17-ish aggregated rows, not the detail.
    """
    counts = detail.groupBy("category_name").agg(F.count(F.lit(1)).alias("rentals"))
    total = F.sum("rentals").over(Window.partitionBy())
    return (counts.select("category_name", "rentals",
                          (F.lit(100.0) * F.col("rentals") / total).alias("percentage"))
            .orderBy(F.col("rentals").desc()))


def genre_trends(detail: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Month by genre matrix of rental counts for the listed genres; 0 where none."""
    month = F.date_format("rental_date", "yyyy-MM").alias("month")
    wide = detail.groupBy(month).pivot("category_name", list(genres)).agg(F.count(F.lit(1)))
    return wide.select("month", *[F.coalesce(F.col(f"`{g}`"), F.lit(0)).cast("long").alias(g)
                                  for g in genres])


def avg_rental_duration(detail: DataFrame) -> DataFrame:
    """Mean (return - rental) in fractional days per category; unreturned rentals ignored."""
    return (detail.where(F.col("return_date").isNotNull())
            .groupBy("category_name")
            .agg(F.avg(duration_days("rental_date", "return_date")).alias("avg_duration_days"))
            .orderBy(F.col("avg_duration_days").desc()))


def customers_per_category(spend: DataFrame) -> DataFrame:
    """Exact count of distinct non-null customer names per category."""
    return (spend.groupBy("category_name")
            .agg(F.count_distinct("customer_name").alias("customer_count"))
            .orderBy(F.col("customer_count").desc()))


def revenue_buckets(spend: DataFrame, lo: int = 10, hi: int = 50) -> DataFrame:
    """Count (customer name, film title) pairs by summed spend band; NULL totals land last."""
    pairs = spend.groupBy("customer_name", "film_title").agg(
        F.sum("total_amount_paid").alias("total_revenue"))
    t = F.col("total_revenue")
    bucket = (F.when(t < lo, F.lit(f"< ${lo}"))
              .when((t >= lo) & (t <= hi), F.lit(f"${lo} - ${hi}"))
              .otherwise(F.lit(f"> ${hi}")))
    return pairs.groupBy(bucket.alias("revenue_bucket")).agg(F.count(F.lit(1)).alias("pair_count"))


def top_customers_per_country(payment: DataFrame, rental: DataFrame, customers: DataFrame,
                              store: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` customers by payments within the country of their store, ties kept (RANK).

    Payments are summed per customer before the customer and store joins, and the
    rank filter lets Spark keep only the top rows per country in each task before
    the shuffle (window group limit).
    """
    per_customer = (payment.select("rental_id", "amount")
                    .join(rental.select("rental_id", "customer_id"), "rental_id", "inner")
                    .groupBy("customer_id").agg(F.sum("amount").alias("total_payment")))
    ranked = (per_customer
              .join(customers.select("customer_id", "store_id", "first_name", "last_name"),
                    "customer_id", "inner")
              .join(F.broadcast(store.select("store_id", "country")), "store_id", "inner"))
    w = Window.partitionBy("country").orderBy(F.col("total_payment").desc())
    return (ranked.withColumn("rank_within_country", F.rank().over(w))
            .where(F.col("rank_within_country") <= k)
            .select("country", "customer_id", full_name("first_name", "last_name").alias("customer_name"),
                    F.col("total_payment").cast(MONEY).alias("total_payment"),
                    F.col("rank_within_country").cast("int")))


def top_films_by_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                         n: int = 10) -> DataFrame:
    """The ``n`` most rented films; rentals are counted per item before the dimension joins."""
    per_item = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("c"))
    dims = F.broadcast(inventory.select("inventory_id", "film_id")
                       .join(film.select("film_id", "title"), "film_id", "inner"))
    return (per_item.join(dims, "inventory_id", "inner")
            .groupBy("film_id", "title").agg(F.sum("c").cast("long").alias("rentals"))
            .orderBy(F.col("rentals").desc(), F.col("film_id").asc()).limit(n))


def films_rented_together(rental: DataFrame, inventory: DataFrame, film: DataFrame, k: int = 5,
                          parts: int = 8) -> DataFrame:
    """For each film the ``k`` other films that most of its customers have also rented.

    A customer counts once per pair of films, however often they were rented; ties go to
    the smaller film_id, and films without a common customer are never paired.  A busy
    customer's pairs are dealt to ``parts`` tasks by their first film, and every task
    counts its pairs before the shuffle, which has at most one row per pair and task.
    """
    titles = film.select("film_id", "title")
    rented = (rental.select("customer_id", "inventory_id").distinct().join(inventory, "inventory_id")
              .join(titles, "film_id").select("customer_id", "film_id").distinct().checkpoint())
    first = rented.withColumn("part", F.pmod("film_id", F.lit(parts)))
    other = (rented.withColumnRenamed("film_id", "other_film_id")
             .withColumn("part", F.explode(F.array(*[F.lit(n).cast("long") for n in range(parts)]))))
    pairs = (first.join(other, ["customer_id", "part"]).where("film_id < other_film_id")
             .groupBy("film_id", "other_film_id").agg(F.count("*").alias("customers")))
    both = F.inline(F.array(*[F.struct(F.col(a).alias("film_id"), F.col(b).alias("other_film_id"), "customers")
                              for a, b in (("film_id", "other_film_id"), ("other_film_id", "film_id"))]))
    order = Window.partitionBy("film_id").orderBy(F.desc("customers"), "other_film_id")
    others = titles.select(F.col("film_id").alias("other_film_id"), F.col("title").alias("other_title"))
    return (pairs.select(both).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(titles, "film_id").join(others, "other_film_id")
            .select("film_id", "rank", "title", "other_film_id", "other_title", "customers"))


def top_films_by_revenue(spend: DataFrame, n: int = 5) -> DataFrame:
    return (spend.groupBy("film_title").agg(F.sum("total_amount_paid").cast(MONEY).alias("Revenue"))
            .orderBy(F.col("Revenue").desc(), F.col("film_title").asc()).limit(n))


def top_customers_by_spend(payment: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest payment totals among known customers (inner join), with names."""
    per = payment.groupBy("customer_id").agg(F.sum("amount").cast(MONEY).alias("total_spent"))
    return (per.join(customers.select("customer_id", "first_name", "last_name"), "customer_id", "inner")
            .select("customer_id", full_name("first_name", "last_name").alias("customer_name"),
                    "total_spent")
            .orderBy(F.col("total_spent").desc(), F.col("customer_id").asc()).limit(n))


def top_customers_by_rentals(rental: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customers with most rentals; unknown customers stay, without a name.

    A left join keeps every counted customer, so the top ``n`` is taken first and
    only those rows are joined to the customer table.
    """
    top = (rental.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rentals"))
           .orderBy(F.col("rentals").desc(), F.col("customer_id").asc()).limit(n))
    return (top.join(customers.select("customer_id", "first_name", "last_name"), "customer_id", "left")
            .select("customer_id", "first_name", "last_name", "rentals")
            .orderBy(F.col("rentals").desc(), F.col("customer_id").asc()))


def pivot_matrix(long: DataFrame, index: str, columns: str, values: str) -> DataFrame:
    """Long to wide without aggregation; a repeated (index, column) cell fails the job."""
    cell = F.when(F.count(F.lit(1)) > 1,
                  F.raise_error(F.lit(f"repeated cell in pivot of {values}"))
                  ).otherwise(F.max(values))
    return long.groupBy(index).pivot(columns).agg(cell)


def rentals_month_year_pivot(rental: DataFrame) -> DataFrame:
    """Monthly rental counts reshaped to one row per month and one column per year."""
    long = (rental.groupBy(F.year("rental_date").alias("year"),
                           F.month("rental_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rentals")))
    wide = pivot_matrix(long, "month", "year", "rentals")
    return wide.select(F.col("month").cast("int"),
                       *[F.col(f"`{c}`").cast("long").alias(c) for c in wide.columns if c != "month"])


def rentals_overlapping(rental: DataFrame, start, end) -> DataFrame:
    """Rentals whose half-open [rental_date, return_date) overlaps [start, end).

    A NULL return date is open-ended; empty periods and touching periods never overlap.
    """
    start = ntz_literal(start) if isinstance(start, dt.datetime) else start
    end = ntz_literal(end) if isinstance(end, dt.datetime) else end
    return (rental.where(range_overlap("rental_date", "return_date", start, end))
            .select("rental_id", "rental_date", "return_date"))


def customer_contacts(customers: DataFrame) -> DataFrame:
    """Customer records projected to id, name, email; bookkeeping columns dropped."""
    return (customers.drop("last_update")
            .select(F.col("customer_id").alias("id"),
                    full_name("first_name", "last_name").alias("name"), "email"))


def word_count(df: DataFrame, col: str) -> DataFrame:
    """Case-sensitive word frequencies: full stops removed, split on each single space.

    Two spaces in a row give an empty token, which is counted like any other.
    """
    words = F.explode(F.split(F.translate(F.col(col), ".", ""), " ", -1)).alias("word")
    return (df.where(F.col(col).isNotNull()).select(words)
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


def film_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Revenue per film title, every payment that leads to a film counted once.

    Payments are summed per rental before the join, which keeps one row per rental on
    either side; categories play no part, so a film in two of them is not counted twice.
    """
    paid = payment.where("rental_id is not null").groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    copies = (inventory.select("inventory_id", "film_id").dropDuplicates(["inventory_id"])
              .join(film.select("film_id", F.col("title").alias("film_title")).dropDuplicates(["film_id"]), "film_id"))
    return (paid.join(rental.select("rental_id", "inventory_id").dropDuplicates(["rental_id"]), "rental_id")
            .join(copies, "inventory_id")
            .groupBy("film_title").agg(F.sum("paid").cast(MONEY).alias("Revenue")))


def customer_retention(rental: DataFrame) -> DataFrame:
    """How many customers of each starting month rent again in each later month.

    A busy customer's rentals are folded to one row per month before anything is
    compared, so the windows hold months, not rentals.
    """
    month = F.year("rental_date") * 12 + F.month("rental_date") - 1
    active = rental.where("customer_id is not null").select("customer_id", month.alias("month")).where(
        "month is not null").distinct()
    start = F.min("month").over(Window.partitionBy("customer_id"))
    counts = (active.withColumn("start", start).groupBy("start", (F.col("month") - F.col("start")).alias("months_since"))
              .agg(F.count("*").alias("customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("start"))
    return counts.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("start") / 12), F.col("start") % 12 + 1).alias("cohort_month"),
        "months_since", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"))
