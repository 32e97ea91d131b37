"""Table maintenance: merges, surrogate ids, rule checks, versions and summaries."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stratus.operators import maintenance as m

SCHEMA = "city string, ts long, temp double, arrived long"


def _rows(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def test_insert_ignore_first_write_wins_and_is_idempotent(spark):
    target = _rows(spark, [("A", 1, 10.0, 1)])
    incoming = _rows(spark, [("A", 1, 99.0, 0), ("B", 1, 5.0, 3), ("B", 1, 6.0, 2),
                             (None, 2, 1.0, 1)])
    once = m.insert_ignore(target, incoming, ["city", "ts"], ["arrived"], not_null=["city"])
    got = sorted(tuple(r) for r in once.collect())
    assert got == [("A", 1, 10.0, 1), ("B", 1, 6.0, 2)]
    twice = m.insert_ignore(once, incoming, ["city", "ts"], ["arrived"], not_null=["city"])
    assert sorted(tuple(r) for r in twice.collect()) == got


def test_insert_replace_replaces_whole_rows(spark):
    target = _rows(spark, [("A", 1, 10.0, 1), ("B", 1, 5.0, 1)])
    incoming = _rows(spark, [("A", 1, 11.0, 9)])
    got = sorted(tuple(r) for r in m.insert_replace(target, incoming, ["city", "ts"]).collect())
    assert got == [("A", 1, 11.0, 9), ("B", 1, 5.0, 1)]


def test_upsert_null_overwrites_and_other_columns_stay(spark):
    schema = "city string, country string, avg double"
    target = spark.createDataFrame([("A", "IN", 1.0), ("B", "US", 2.0)], schema)
    incoming = spark.createDataFrame([("A", "XX", None), ("C", "BR", 3.0)], schema)
    out = m.upsert(target, incoming, ["city"], ["avg"])
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("A", "IN", None), ("B", "US", 2.0), ("C", "BR", 3.0)]
    again = m.upsert(out, incoming, ["city"], ["avg"])
    assert sorted(tuple(r) for r in again.collect()) == got


def test_surrogate_id_depends_only_on_key(spark):
    a = spark.createDataFrame([("A", 1), ("B", 2)], "city string, ts long")
    b = spark.createDataFrame([("B", 2), ("C", 3), ("A", 1)], "city string, ts long").repartition(3)
    ids_a = {(r.city, r.ts): r.id for r in m.with_defaults(a, ["city", "ts"], {}).collect()}
    ids_b = {(r.city, r.ts): r.id for r in m.with_defaults(b, ["city", "ts"], {}).collect()}
    assert ids_a[("A", 1)] == ids_b[("A", 1)] and ids_a[("B", 2)] == ids_b[("B", 2)]
    assert len(set(ids_b.values())) == 3


def test_constraint_violations(spark):
    child = spark.createDataFrame([(1, 10, "x"), (1, 11, "y"), (2, None, None), (3, 99, "z")],
                                  "id long, parent long, name string")
    parent = spark.createDataFrame([(10,), (11,)], "pid long")
    out = m.constraint_violations(child, "id", not_null=["name"], unique=["id"],
                                  references={"parent": (parent, "pid")})
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, "unique"), (2, "not_null:name"), (3, "fk:parent")]


def test_unique_ignore_case(spark):
    # made-up addresses for the test
    df = spark.createDataFrame([(2, "A@x.io"), (1, "a@X.io"), (3, "b@x.io"), (4, None)],
                               "customer_id long, email string")
    got = {r.customer_id: r.accepted for r in m.unique_ignore_case(df, "email", "customer_id").collect()}
    assert got == {1: True, 2: False, 3: True}


def test_update_where_adds_nullable_column(spark):
    df = spark.createDataFrame([(1, "NC-17"), (2, "G"), (3, None)], "film_id long, rating string")
    out = m.update_where(df, "note", F.col("rating") == "NC-17", "restricted")
    assert [r.note for r in out.orderBy("film_id").collect()] == ["restricted", None, None]


def test_versions_time_travel_and_casting(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="stratus-versions-"), "lake")
    v0 = spark.createDataFrame([("Mumbai", dt.date(2025, 5, 17), 31.0)], "city string, day date, t double")
    assert m.append_version(spark, v0, path, mode="create") == 0
    with pytest.raises(Exception):
        m.append_version(spark, v0, path, mode="create")
    before = sorted(tuple(r) for r in m.read_version(spark, path, 0).collect())
    v1 = spark.createDataFrame([("Mumbai", "2025-05-18", 33.1)], "city string, day string, t double")
    assert m.append_version(spark, v1, path) == 1
    assert sorted(tuple(r) for r in m.read_version(spark, path, 0).collect()) == before
    latest = m.read_version(spark, path)
    assert latest.count() == 2 and dict(latest.dtypes)["day"] == "date"
    stats = {(r.version, r.column_name): r for r in
             m.version_stats(m.read_version(spark, path, keep_version=True), ["day", "t"]).collect()}
    assert stats[(1, "day")].min_value == "2025-05-18" and stats[(0, "t")].max_value == "31.0"


def test_refresh_summary_stays_stale_until_refreshed(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="stratus-summary-"), "s")
    src = os.path.join(tempfile.mkdtemp(prefix="stratus-src-"), "t")
    spark.createDataFrame([(1,)], "x long").write.parquet(src)
    build = spark.read.parquet(src).agg(F.count(F.lit(1)).alias("n"))
    assert m.refresh_summary(build, path).first().n == 1
    spark.createDataFrame([(2,)], "x long").write.mode("append").parquet(src)
    assert spark.read.parquet(path).first().n == 1
    rebuilt = spark.read.parquet(src).agg(F.count(F.lit(1)).alias("n"))
    assert m.refresh_summary(rebuilt, path).first().n == 2


def test_latest_per_key(spark):
    df = spark.createDataFrame([("A", 1, 5.0), ("A", 3, 6.0), ("B", 2, 7.0)], "k string, v long, x double")
    got = sorted(tuple(r) for r in m.latest_per_key(df, ["k"], ["v"]).collect())
    assert got == [("A", 3, 6.0), ("B", 2, 7.0)]


def test_surrogate_ids_of_different_keys_never_clash(spark, monkeypatch):
    rows = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "k string, n int")
    ids = {(r.k, r.id) for r in m.with_defaults(rows, ["k", "n"], {}).collect()}
    assert len(ids) == 2
    monkeypatch.setattr(m, "surrogate_id", lambda *key: F.lit(7).cast("long"))
    with pytest.raises(Exception, match="two keys share the id 7"):
        m.with_defaults(rows, ["k", "n"], {}).collect()
