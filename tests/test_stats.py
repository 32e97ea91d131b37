"""Distribution statistics against brute-force numpy on small made-up samples."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.operators import stats

SAMPLE = [("a", v) for v in (1.0, 2.0, 2.0, 3.0, 4.0, 10.0, 50.0, -30.0)] + \
         [("b", 5.0), ("c", 1.0), ("c", 1.0), ("c", None)]


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(SAMPLE, "k string, v double")


def _vals(key):
    return np.array([v for k, v in SAMPLE if k == key and v is not None])


def test_box_stats(frame):
    got = {r.k: r for r in stats.box_stats(frame, "k", "v").collect()}
    for key in ("a", "b", "c"):
        x = _vals(key)
        q1, med, q3 = np.percentile(x, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[key]
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
        assert r.lower_whisker == x[x >= lo].min() and r.upper_whisker == x[x <= hi].max()
        assert r.outliers == int(((x < lo) | (x > hi)).sum())


def test_approx_quartiles_rank_bound(frame):
    for r in stats.approx_quartiles(frame, "k", "v").collect():
        x = np.sort(_vals(r.k))
        n = len(x)
        assert r.n == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, v in enumerate(x) if v == q]
            assert ranks and min(abs(rank - p * n) for rank in ranks) <= 0.01 * n + 1


def test_histogram_keeps_empty_bins_and_closes_last(frame):
    rows = stats.histogram(frame, "v", 20).orderBy("bin").collect()
    x = np.array([v for _, v in SAMPLE if v is not None])
    counts, edges = np.histogram(x, bins=20, range=(x.min(), x.max()))
    assert [r["count"] for r in rows] == counts.tolist()
    assert [r.bin_start for r in rows] == pytest.approx(edges[:-1].tolist())


def test_histogram_constant_values(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = stats.histogram(df, "v", 20).orderBy("bin").collect()
    assert rows[0]["count"] == 2 and sum(r["count"] for r in rows) == 2
    assert all(r.bin_start == r.bin_end == 3.0 for r in rows)


def test_density_curve_matches_direct_sum(frame):
    x = np.array([v for _, v in SAMPLE if v is not None])
    n, h = len(x), x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min(), x.max(), 200)
    want = [np.exp(-0.5 * ((g - x) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi)) for g in grid]
    got = stats.density_curve(frame, "v", 200).orderBy("point_index").collect()
    assert [r.x for r in got] == pytest.approx(grid.tolist())
    assert [r.density for r in got] == pytest.approx(want, rel=1e-9)


def test_describe(frame):
    rows = {r.column_name: r for r in stats.describe(frame).collect()}
    x = _vals("a").tolist() + [5.0, 1.0, 1.0]
    v = rows["v"]
    assert v.rows == len(SAMPLE) and v["count"] == len(x) and v.null_count == 1
    assert v.mean == pytest.approx(np.mean(x)) and v.std == pytest.approx(np.std(x, ddof=1))
    assert (v.q25, v.q50, v.q75) == pytest.approx(tuple(np.percentile(x, [25, 50, 75])))
    assert rows["k"].mean is None and rows["k"].data_type == "string"


def test_exact_quantiles_of_large_and_small_groups(spark):
    rng = np.random.default_rng(7)
    hot = np.round(rng.normal(20, 5, 20000), 1)          # many repeated values
    cold = rng.uniform(-5, 5, 150)                        # small group
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in cold]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    probs = (0.0, 0.25, 0.5, 0.75, 1.0)
    got = {r.k: (r.n, r.q) for r in stats.exact_quantiles(df, "v", probs, ["k"]).collect()}
    for key, x in (("hot", hot), ("cold", cold)):
        n, q = got[key]
        assert n == len(x)
        assert q == pytest.approx(np.percentile(x, [p * 100 for p in probs]).tolist(), rel=1e-12)
    whole = stats.exact_quantiles(df, "v", (0.5,)).first()
    assert whole.q[0] == pytest.approx(float(np.percentile(np.concatenate([hot, cold]), 50)))


def test_exact_quantiles_heavy_ties_and_null_key(spark):
    rng = np.random.default_rng(11)
    tied = rng.choice([1.0, 2.0, 2.5, 9.0], size=30000, p=[0.1, 0.6, 0.2, 0.1])
    rows = [(None, float(v)) for v in tied] + [("x", 4.0), ("x", 8.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    probs = (0.25, 0.5, 0.75, 0.999)
    got = {r.k: r.q for r in stats.exact_quantiles(df, "v", probs, ["k"]).collect()}
    assert got[None] == pytest.approx(np.percentile(tied, [p * 100 for p in probs]).tolist())
    assert got["x"] == pytest.approx([5.0, 6.0, 7.0, 7.996])


def test_profile_of_columns_without_values(spark):
    df = spark.createDataFrame([(1, None, "a"), (4, None, None)], "n int, empty double, word string")
    rows = {r.column_name: r for r in stats.describe(df).collect()}
    assert (rows["n"].q25, rows["n"].q50, rows["n"].q75) == (1.75, 2.5, 3.25)
    empty = rows["empty"]
    assert (empty["count"], empty.null_count, empty.mean, empty.q25, empty.q50, empty.q75) == (0, 2, None, None, None, None)
    words = stats.describe(df.select("word")).first()
    assert (words["count"], words.null_count, words.q50) == (1, 1, None)
    nothing = {r.column_name: r for r in stats.describe(df.limit(0)).collect()}
    assert (nothing["n"].rows, nothing["n"].q50) == (0, None)


def test_quantiles_of_one_group_spread_over_many_tasks(spark):
    df = spark.range(100_000).select(F.lit("all").alias("k"), (F.col("id") * 7919 % 100_000).cast("double").alias("v"))
    for keys in ([], ["k"]):
        row = stats.exact_quantiles(df, "v", (0.25, 0.5, 0.999), keys).first()
        assert row.n == 100_000 and row.q == pytest.approx([24999.75, 49999.5, 99899.001])
