"""Hard negatives against a comparison of all vectors."""

import math

import numpy as np
import pytest

from stratus.llm import hard_negatives as module
from stratus.llm.hard_negatives import hard_negatives
from stratus.llm.split_tree import SplitTree

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _expected(rows: list[tuple], every: int) -> list[tuple]:
    kept = {}
    for i, x, label, _ in rows:
        if i is not None and label is not None and x is not None and all(c is not None and math.isfinite(c) for c in x):
            row = (label, [math.floor(256 * float(np.float32(c))) for c in x])
            kept[i] = min(kept.get(i, row), row)
    out = []
    for a, (label, x) in kept.items():
        if a % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other == label) for i, (other, y) in kept.items() if i != a)
        for less, p, _ in [s for s in scored if s[2]][:5]:
            fits = [(n, i) for n, i, same in scored if not same and 80 * -less <= 100 * -n <= 100 * -less]
            out += [(a, p, rank, i, -less, -n) for rank, (n, i) in enumerate(fits[:5], 1)]
    return sorted(out)


def _rows(count: int, centres: int, spread: float, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    middle = rng.normal(size=(centres, 8))
    own = rng.integers(0, centres, count)
    x = middle[own] + spread * rng.normal(size=(count, 8))
    return [(k, x[k].tolist(), int(rng.integers(0, 3)), "x") for k in range(count)]


@pytest.mark.parametrize("centres, spread", [(1, 1.0), (15, 0.05)])
def test_negatives_equal_a_comparison_of_all_vectors(spark, monkeypatch, centres, spread):
    monkeypatch.setattr(module, "SAMPLE", 150)
    monkeypatch.setattr(module, "PART", 20)
    monkeypatch.setattr(module, "SLICE", 9)
    rows = _rows(600, centres, spread, 6)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), every=20)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 20)


def test_odd_vectors(spark):
    same = [(k, [0.5, 0.25], k % 2, None) for k in range(100, 160)]  # ties go to smaller ids
    odd = [(None, [1.0, 1.0], 1, None), (1, None, 1, None), (2, [1.0, None], 1, None), (3, [float("nan"), 1.0], 0, None),
           (4, [float("inf"), 1.0], 0, None), (5, [1.0, 1.0], None, None), (6, [], 1, None), (7, [0.5], 0, None),
           (200, [0.5, 0.5], 1, None), (200, [0.5, 0.5], 1, None), (200, [0.1, 0.5], 0, None), (300, [-1.0, 0.0], 0, None)]
    found = hard_negatives(spark.createDataFrame(same + odd, SCHEMA))
    assert sorted(map(tuple, found.collect())) == _expected(same + odd, 100)
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
    assert hard_negatives(spark.createDataFrame(odd[:6], SCHEMA)).collect() == []


def test_leaves_out_of_reach_hold_nothing_sought():
    rng = np.random.default_rng(7)
    middle = rng.normal(size=(30, 16)) * 100
    x = np.floor(middle[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 16)) * 3)
    tree = SplitTree(x[:200], fanout=6, depth=2)
    slots, low, high = tree.ranges(x)
    tree.low.ravel()[slots], tree.high.ravel()[slots] = low, high
    leaf, queries = tree.place(x), x[:60]
    scores = queries @ x.T
    least, most = np.quantile(scores, 0.97, 1), np.quantile(scores, 0.99, 1)
    reach = tree.reach(queries, least, most)
    row, column = np.nonzero((scores >= least[:, None]) & (scores <= most[:, None]))
    assert reach[row, leaf[column]].all()
    assert reach.mean() < 0.5
