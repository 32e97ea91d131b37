"""Stock use and linked accounts, on small made-up tables."""

import datetime as dt
import random

from stratus.operators.accounts import linked_accounts
from stratus.operators.stock import peak_stock_use

T0 = dt.datetime(2025, 3, 1, 12)


def test_peak_stock_use_equals_a_count_at_every_start(spark):
    rng = random.Random(3)
    copies = [(i, 1 + i % 3, 1 + i % 2) for i in range(12)] + [(50, 9, 1)]
    rentals = []
    for n in range(300):
        start = T0 + dt.timedelta(hours=rng.randrange(200))
        end = None if rng.random() < 0.03 else start + dt.timedelta(hours=rng.randrange(-3, 60))
        rentals.append((n, rng.choice([*range(12), 777]), start, end))
    got = peak_stock_use(spark.createDataFrame(copies, "inventory_id long, film_id long, store_id long"),
                         spark.createDataFrame(rentals, "rental_id long, inventory_id long, rental_date timestamp_ntz, "
                                                        "return_date timestamp_ntz"))
    assert got.dtypes == [("film_id", "bigint"), ("store_id", "bigint"), ("copies", "bigint"),
                          ("peak_rentals", "bigint"), ("peak_from", "timestamp_ntz")]
    expected = set()
    for item in {c[1:] for c in copies}:
        own = {c[0] for c in copies if c[1:] == item}
        periods = [(s, e or dt.datetime.max) for _, i, s, e in rentals if i in own and (e is None or e > s)]
        peak, at = max(((sum(s <= t < e for s, e in periods), t) for t, _ in periods),
                       key=lambda x: (x[0], dt.datetime.max - x[1]), default=(0, None))
        expected.add((*item, len(own), peak, at))
    assert {tuple(r) for r in got.collect()} == expected


def test_linked_accounts_follow_addresses_and_payments(spark):
    customers = spark.createDataFrame(
        [(1, "A@x.org"), (2, "a@X.org"), (3, None), (4, ""), (5, ""), (6, " a@x.org"), (7, "É@y.org"), (8, "é@y.org"), (9, None)],
        "customer_id long, email string")
    rental = spark.createDataFrame([(10, 2), (11, 7), (12, 99), (13, 4)], "rental_id long, customer_id long")
    payment = spark.createDataFrame([(3, 10), (3, 10), (9, 11), (5, 12), (99, 13), (6, None), (6, 500), (4, 13)],
                                    "customer_id long, rental_id long")
    got = {tuple(r) for r in linked_accounts(customers, rental, payment).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1), (7, 7, 3), (8, 7, 3), (9, 7, 3)}
    assert linked_accounts(customers.limit(0), rental, payment).count() == 0
