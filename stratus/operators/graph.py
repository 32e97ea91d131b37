"""Connected components of a large graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in `edges` (columns a, b); component is its least id.

    Each round links every node's larger neighbours to its least one, then every node
    to the least of its smaller ones; the edges settle into one star per component in
    a few rounds even for long chains.  Nothing is gathered per node, so a node with
    very many links needs no memory, and each round is cut off with a checkpoint.
    Null ids are ignored; an empty table gives an empty result.
    """
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.lit(True).alias("moved"))
             .where("a is not null and b is not null and a != b").checkpoint())
    while not edges.where("moved").isEmpty():
        edges = _link_smaller(_link_larger(edges)).checkpoint()
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _link_larger(edges: DataFrame) -> DataFrame:
    """`moved` tells which edges now end elsewhere."""
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.select(F.inline(ends)).groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (edges.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a")
            .select(F.col("v").alias("a"), F.col("m").alias("b"), (F.col("m") != F.col("a")).alias("moved")))


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Edges may repeat; the result has each edge of a node once."""
    node = Window.partitionBy("a").orderBy("b", F.col("moved").desc())
    least = F.first("b").over(node.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (edges.select("a", "b", "moved", least.alias("m"), F.lag("b").over(node).alias("before"))
            .where("before is null or before != b")
            .select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"),
                    (F.col("moved") | (F.col("b") != F.col("m"))).alias("moved")))
