"""Keyed selection without windows: pick one row per key with a partial aggregate.

``min(struct(order..., payload...))`` is combined map-side before the shuffle, so a
key that holds a large share of the rows is reduced in every task first and never
lands whole in one task, unlike ``row_number()`` over a window partitioned by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence, rest: Sequence[str]) -> Column:
    parts = []
    for i, o in enumerate(order):
        c = F.col(o) if isinstance(o, str) else o
        parts.append(c.alias(f"_o{i}"))
    parts.extend(F.col(c).alias(c) for c in rest)
    return F.struct(*parts)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence, *,
                  largest: bool = False) -> DataFrame:
    """One whole row per ``key``: the one that sorts first by ``order`` (last with ``largest``).

    Order columns should be non-null and together unique within a key; NULLs sort first.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    agg = F.max if largest else F.min
    picked = df.groupBy(*key).agg(agg(_order_struct(order, rest)).alias("_pick"))
    return picked.select(*key, *[F.col("_pick")[c].alias(c) for c in rest]).select(*df.columns)
