"""Sharding by a weighted hash tree: region, rack, shard.

Every document descends the tree.  At each level each child draws a number from the
document's key and its own name, scaled by its weight, and the best draw wins.  A child
whose weight grows only wins documents, one that shrinks only loses some, and documents
elsewhere keep their place: movement stays inside the subtrees whose weights change.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def even_tree(shards: int, racks: int = 2, per_rack: int = 4) -> list[tuple[int, int, int, float]]:
    """(region, rack, shard, weight) of `shards` equal shards, filling region by region.

    Shard numbers decide the place, so one shard more leaves all others where they are.
    """
    return [(s // (racks * per_rack), s // per_rack % racks, s, 1.0) for s in range(shards)]


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw of rate `weight`; the least of several is won in proportion."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11).cast("double")
    return -F.log((bits + 0.5) / float(1 << 53)) / weight


def _winner(key: Column, draws: Iterable[tuple[str, float, Column]]) -> Column:
    """The value of the child with the least draw."""
    rows = [F.struct(_draw(key, name, weight).alias("d"), F.lit(k).alias("k"), value.alias("v"))
            for k, (name, weight, value) in enumerate(draws)]
    return (F.least(*rows) if len(rows) > 1 else rows[0])["v"]


def place(key: Column, tree: list[tuple[int, int, int, float]]) -> Column:
    """The shard of a document key under `tree`, rows (region, rack, shard, weight)."""
    tree = [row for row in tree if row[3] > 0]
    if not tree:
        raise ValueError("a shard tree needs a shard of positive weight")

    def level(rows, depth, path):
        """The name, weight and choice of each child of one node."""
        children = {}
        for row in rows:
            children.setdefault(row[depth], []).append(row)
        for child, own in children.items():
            name = f"{path}/{child}"
            yield name, sum(r[3] for r in own), name, own

    def choose(rows, depth, path):
        found = list(level(rows, depth, path))
        won = _winner(key, [(name, weight, F.lit(name)) for name, weight, _, _ in found])
        if depth == 2:
            return won
        picks = [(name, choose(own, depth + 1, name)) for name, _, _, own in found]
        if len(picks) == 1:
            return picks[0][1]
        return reduce(lambda rest, p: F.when(won == p[0], p[1]).otherwise(rest), picks[:-1], picks[-1][1])

    return F.substring_index(choose(tree, 0, ""), "/", -1).cast("int")


def with_slots(rows: DataFrame, shard: str = "shard", key: str = "doc_id") -> DataFrame:
    """Number the rows of every shard from 0 without gaps, in a column slot.

    A shard may hold a large part of the table, so it is cut into buckets by key, the
    buckets' sizes are added up, and each bucket numbers its own rows.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), parts).cast("int"))
    sizes = rows.groupBy(shard, "_bucket").count()
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select(shard, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    inside = F.row_number().over(Window.partitionBy(shard, "_bucket").orderBy(key)).cast("long")
    return (rows.withColumn("_inside", inside).join(first, [shard, "_bucket"])
            .withColumn("slot", F.col("_first") + F.col("_inside") - 1)
            .drop("_bucket", "_inside", "_first"))


def assign_shards(docs: DataFrame, tree: list[tuple[int, int, int, float]],
                  grown: list[tuple[int, int, int, float]] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    The key alone decides, so text, order and repeated runs change nothing; rows that
    repeat an id share a shard, and null ids go to one shard as one key.  size is the
    text's UTF-8 bytes plus 16 of overhead.  grown_shard is the place under `grown`.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
                       place(key, tree).alias("shard"),
                       (place(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    return with_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
