"""Rental report edge cases on small made-up shop tables."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from stratus.operators import rentals as r

D = decimal.Decimal
T0 = dt.datetime(2025, 1, 6, 10, 0)


@pytest.fixture(scope="module")
def shop(spark):
    t = {}
    t["category"] = spark.createDataFrame([(1, "Action", T0), (2, "Drama", T0)],
                                          "category_id long, name string, last_update timestamp_ntz")
    t["film"] = spark.createDataFrame([(10, "ALPHA"), (11, "BETA"), (12, "ALPHA")], "film_id long, title string")
    t["film_category"] = spark.createDataFrame([(10, 1), (11, 2), (12, 1), (11, 1)], "film_id long, category_id long")
    t["inventory"] = spark.createDataFrame([(100, 10, 1), (101, 11, 2), (102, 12, 1)],
                                           "inventory_id long, film_id long, store_id long")
    t["store"] = spark.createDataFrame([(1, "Kenya"), (2, "Japan")], "store_id long, country string")
    t["rental_customer"] = spark.createDataFrame(
        [(1, 1, "ANA", "LI"), (2, 1, "BO", None), (3, 1, "CY", "DU"), (4, 1, "DE", "EL"), (5, 2, "ED", "FO")],
        "customer_id long, store_id long, first_name string, last_name string")
    t["rental"] = spark.createDataFrame(
        [(1000, T0, 100, 1, T0 + dt.timedelta(days=2)), (1001, T0 + dt.timedelta(days=7), 100, 1, None),
         (1002, T0, 101, 2, T0 + dt.timedelta(hours=12)), (1003, T0, 102, 3, T0),
         (1004, T0, 101, 4, T0), (1005, T0, 100, 5, T0), (1006, T0, 999, 9, T0)],
        "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, "
        "return_date timestamp_ntz")
    t["payment"] = spark.createDataFrame(
        [(1, 1, 1000, D("4.00")), (2, 1, 1001, D("6.00")), (3, 2, 1002, D("50.00")),
         (4, 3, 1003, D("30.00")), (5, 4, 1004, D("30.00")), (6, 5, 1005, D("7.00")),
         (7, 3, None, D("1.00"))],
        "payment_id long, customer_id long, rental_id long, amount decimal(5,2)")
    return t


def test_film_rented_twice_repeats_pair_total(shop):
    spend = r.customer_film_spend(shop)
    rows = spend.where(F.col("rental_id").isin(1000, 1001)).collect()
    assert sorted(x.total_amount_paid for x in rows) == [D("10.00"), D("10.00")]
    assert {x.customer_name for x in spend.where(F.col("rental_id") == 1002).collect()} == {None}


def test_revenue_buckets_inclusive_bounds(shop):
    spend = r.customer_film_spend(shop)
    got = {x.revenue_bucket: x.pair_count for x in r.revenue_buckets(spend).collect()}
    # pairs: (ANA LI, ALPHA)=20 [two rentals x 10], (NULL, BETA)=100 [two categories x 50],
    # (CY DU, ALPHA)=30, (DE EL, BETA)=60, (ED FO, ALPHA)=7
    assert got == {"$10 - $50": 2, "> $50": 2, "< $10": 1}


def test_rank_ties_keep_more_than_k(shop):
    out = r.top_customers_per_country(shop["payment"], shop["rental"], shop["rental_customer"],
                                      shop["store"], k=2).collect()
    kenya = sorted((x.rank_within_country, x.customer_id) for x in out if x.country == "Kenya")
    assert kenya == [(1, 2), (2, 3), (2, 4)]


def test_pivot_keeps_missing_cells_null_and_rejects_repeats(spark):
    long = spark.createDataFrame([(1, 2024, 5), (1, 2025, 6), (2, 2025, 7)], "month int, year int, n long")
    wide = {x.month: (x["2024"], x["2025"]) for x in r.pivot_matrix(long, "month", "year", "n").collect()}
    assert wide == {1: (5, 6), 2: (None, 7)}
    repeated = long.unionByName(spark.createDataFrame([(2, 2025, 1)], "month int, year int, n long"))
    with pytest.raises(Exception):
        r.pivot_matrix(repeated, "month", "year", "n").collect()


def test_weekday_calendar_has_seven_rows(shop):
    rows = r.rentals_per_weekday(shop["rental"]).collect()
    assert [x.day_name for x in rows] == list(r.WEEKDAYS)
    assert rows[0].rentals == 7 and all(x.rentals == 0 for x in rows[1:])


def test_unreturned_rentals_ignored_and_negative_kept(shop):
    detail = r.rental_detail(shop["rental"], shop["inventory"], shop["film"], shop["film_category"],
                             shop["category"])
    got = {x.category_name: x.avg_duration_days for x in r.avg_rental_duration(detail).collect()}
    assert got["Drama"] == pytest.approx((0.5 + 0.0) / 2)


def test_film_revenue_counts_each_payment_once(shop):
    rows = r.film_revenue(shop["payment"], shop["rental"].union(shop["rental"]), shop["inventory"], shop["film"]).collect()
    assert {tuple(x) for x in rows} == {("ALPHA", D("47.00")), ("BETA", D("80.00"))}


def test_customer_retention(spark):
    visits = [(1, dt.datetime(2024, 12, 31)), (1, dt.datetime(2025, 2, 1)), (1, dt.datetime(2025, 2, 2)),
              (2, dt.datetime(2024, 12, 1)), (3, dt.datetime(2025, 2, 9)), (None, dt.datetime(2025, 2, 9)), (3, None)]
    rental = spark.createDataFrame(visits, "customer_id long, rental_date timestamp_ntz")
    assert {tuple(x) for x in r.customer_retention(rental).collect()} == {
        ("2024-12", 0, 2, 2, 1.0), ("2024-12", 2, 1, 2, 0.5), ("2025-02", 0, 1, 1, 1.0)}


def test_order_summary_keeps_customers_without_payments(spark):
    customers = spark.createDataFrame([(1,), (2,), (3,)], "customer_id long")
    payments = spark.createDataFrame(
        [(10, 1, D("4.50")), (11, 1, D("-1.00")), (12, 3, D("0.00")), (13, 9, D("7.00"))],
        "payment_id long, customer_id long, amount decimal(5,2)")
    assert sorted(map(tuple, r.order_summary(customers, payments).collect())) == [
        (1, 2, D("3.50")), (2, 0, None), (3, 1, D("0.00"))]


def test_films_rented_together(spark):
    film = spark.createDataFrame([(i, "SAME" if i < 3 else f"F{i}") for i in range(1, 9)], "film_id long, title string")
    inventory = spark.createDataFrame([(10 * i, i) for i in range(1, 9)] + [(11, 1), (990, 99)], "inventory_id long, film_id long")
    rented = {1: [10, 11, 20, 30, 990, 77], 2: [10, 20, 20], 3: [30, 40], 4: [80], 5: [10, 30, 40, 50, 60, 70]}
    rental = spark.createDataFrame([(c, i) for c, items in rented.items() for i in items], "customer_id long, inventory_id long")
    got = {}
    for row in r.films_rented_together(rental, inventory, film).collect():
        got.setdefault(row.film_id, []).append((row["rank"], row.title, row.other_film_id, row.other_title, row.customers))
    assert sorted(got[1]) == [(1, "SAME", 2, "SAME", 2), (2, "SAME", 3, "F3", 2), (3, "SAME", 4, "F4", 1),
                              (4, "SAME", 5, "F5", 1), (5, "SAME", 6, "F6", 1)]
    assert sorted(got[2]) == [(1, "SAME", 1, "SAME", 2), (2, "SAME", 3, "F3", 1)]
    assert 8 not in got and 99 not in got


@pytest.fixture(scope="module")
def detail(shop):
    return r.rental_detail(*(shop[t] for t in ("rental", "inventory", "film", "film_category", "category")))


@pytest.fixture(scope="module")
def spend_rows(spark):
    rows = [("A", "Action", "ANA LI", "5.00"), ("A", "Action", "BO MA", "5.00"), ("B", "Action", "ANA LI", "30.00"),
            ("C", "Action", None, None), ("B", "Drama", "CY DU", "100.00"), ("D", "Drama", None, "130.00"),
            ("E", "Music", "CY DU", "7.00")]
    return spark.createDataFrame([(*row[:3], row[3] and D(row[3])) for row in rows],
                                 "film_title string, category_name string, customer_name string, total_amount_paid decimal(18,2)")


def test_films_above_the_average_row_of_their_category(spend_rows):
    # Action: 40.00 over three rows with an amount; Drama: 115.00; a film that only equals the average stays out
    got = {c: [tuple(x) for x in r.above_category_average(spend_rows, c).collect()] for c in ("Action", "Drama", "Music", "None")}
    assert got == {"Action": [("B", "Action", D("30.00"))], "Drama": [("D", "Drama", D("130.00"))], "Music": [], "None": []}


def test_category_share_counts_a_film_in_each_of_its_categories(detail):
    assert [tuple(x) for x in r.category_share(detail).collect()] == [("Action", 6, 75.0), ("Drama", 2, 25.0)]
    assert r.category_share(detail.where("false")).count() == 0


def test_genre_trends_has_zeros_and_only_the_chosen_genres(spark):
    days = [("Drama", (2025, 1, 31)), ("Action", (2025, 2, 1)), ("Drama", (2025, 2, 1)), ("Drama", (2025, 2, 28)),
            ("Action", (2025, 3, 1))]
    rows = spark.createDataFrame([(g, dt.datetime(*d)) for g, d in days], "category_name string, rental_date timestamp_ntz")
    table = r.genre_trends(rows, ["Drama", "Horror"])
    assert table.columns == ["month", "Drama", "Horror"]
    assert sorted(map(tuple, table.collect())) == [("2025-01", 1, 0), ("2025-02", 2, 0), ("2025-03", 0, 0)]


def test_customers_per_category_counts_names_once(spend_rows):
    assert {tuple(x) for x in r.customers_per_category(spend_rows).collect()} == {("Action", 2), ("Drama", 1), ("Music", 1)}


def test_top_films_by_revenue_orders_ties_by_title(spend_rows):
    assert [tuple(x) for x in r.top_films_by_revenue(spend_rows, 2).collect()] == [("B", D("130.00")), ("D", D("130.00"))]
    assert [x.film_title for x in r.top_films_by_revenue(spend_rows).collect()] == ["B", "D", "A", "E", "C"]
