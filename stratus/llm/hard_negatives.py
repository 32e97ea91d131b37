"""Hard negatives: vectors that are nearly as similar to an anchor as its positives are,
but carry another label.

The vectors are placed in the leaves of a split tree.  Searches are sent only to leaves
that can hold what they look for, and there every vector is compared, so results are exact.
A leaf of any size is cut into parts and the searches into slices; a task holds one part
and one slice at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.split_tree import SplitTree

#: Vectors, on average, that the tree's split points and first bounds are taken from.
SAMPLE = 4096
#: Most vectors of a part, and most searches of a slice, on average.
PART, SLICE = 32_768, 16_384
#: Inner products computed at once.
_CELLS = 1 << 20
_NONE = np.iinfo(np.int64).min
_FOUND = "anchor_id long, target long, found_id long, score long"


def _matrix(column: pa.Array, width: int, fill: int = 0) -> np.ndarray:
    """A list column as one row per list, short lists filled up."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    out = np.full((len(column), width), fill, np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors."""
    if len(a) and len(b) and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(column, score) of the k greatest scores of every row, of equal ones the first."""
    rows = np.arange(len(scores))
    at, found = np.zeros((len(scores), k), np.int64), np.full((len(scores), k), _NONE)
    for n in range(k if scores.shape[1] else 0):
        at[:, n] = scores.argmax(1)
        found[:, n] = scores[rows, at[:, n]]
        scores[rows, at[:, n]] = _NONE
    return at, found


def _search(vectors: dict, searches: dict, same_label: bool, k: int):
    """For blocks of searches and each of their targets: (rows, target number, column, score)."""
    step = max(1, _CELLS // max(1, len(vectors["ids"])))
    for at in range(0, len(searches["ids"]), step):
        rows = slice(at, at + step)
        scores = _products(searches["x"][rows], vectors["x"])
        right = (searches["labels"][rows, None] == vectors["labels"]) == same_label
        right &= searches["ids"][rows, None] != vectors["ids"]
        for n in range(searches["least"].shape[1]):
            within = (right & (scores >= searches["least"][rows, n, None])
                      & (scores <= searches["most"][rows, n, None]))
            yield rows, n, *_best(np.where(within, scores, _NONE), k)


def _vectors(table: pa.Table, dim: int) -> dict:
    order = np.argsort(table["vec_id"].to_numpy(), kind="stable")
    return {"ids": table["vec_id"].to_numpy()[order], "labels": table["label"].to_numpy()[order],
            "x": _matrix(table["vector"], dim)[order]}


def _searches(table: pa.Table | pa.RecordBatch, dim: int) -> dict:
    width = max(table["least"].combine_chunks().value_lengths().to_numpy().max(initial=0) if isinstance(table, pa.Table)
                else table["least"].value_lengths().to_numpy().max(initial=0), 1)
    return {"ids": table["anchor_id"].to_numpy(), "labels": table["label"].to_numpy(),
            "x": _matrix(table["vector"], dim), "target": _matrix(table["target"], width),
            "least": _matrix(table["least"], width, 1), "most": _matrix(table["most"], width, 0)}


class VectorIndex:
    """Labelled integer vectors in the leaves of a split tree."""

    def __init__(self, vectors: DataFrame):
        """`vectors` has vec_id long, label long and vector array<long>, ids without repeats."""
        vectors = vectors.checkpoint()
        total, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        self.dim = dim = max(dim or 0, 1)
        taken = F.pmod(F.xxhash64("vec_id"), F.lit(max(total, 1))) < SAMPLE
        self.sample = _vectors(vectors.where(taken).toArrow(), dim)
        self.tree = tree = SplitTree(self.sample["x"])

        def place(batches):
            for batch in batches:
                leaf = tree.place(_matrix(batch["vector"], dim).astype(float))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

        def ranges(batches):
            low, high = np.full(tree.low.size, np.inf), np.full(tree.low.size, -np.inf)
            for batch in batches:
                slots, least, most = tree.ranges(_matrix(batch["vector"], dim).astype(float))
                low[slots], high[slots] = np.minimum(low[slots], least), np.maximum(high[slots], most)
            slots = np.flatnonzero(low <= high)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(low[slots]), pa.array(high[slots])],
                                             ["slot", "low", "high"])

        self.rows = vectors.mapInArrow(place, "vec_id long, label long, vector array<long>, leaf long")
        found = (vectors.mapInArrow(ranges, "slot long, low double, high double")
                 .groupBy("slot").agg(F.min("low"), F.max("high")).toArrow())  # as many rows as the tree has ranges
        slots = found["slot"].to_numpy()
        tree.low.ravel()[slots], tree.high.ravel()[slots] = found[1].to_numpy(), found[2].to_numpy()
        self.parts = self.rows.groupBy("leaf").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))

    def best(self, searches: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The k best vectors for every anchor and target: anchor_id, target, found_id, score, rank.

        `searches` has anchor_id, label, vector and three arrays of equal length: target,
        and the least and the most that a score may be.  Only vectors of the same label
        count, or only those of others; higher scores come first, then smaller ids.
        """
        tree, dim, sample = self.tree, self.dim, self.sample

        def route(batches):
            for batch in batches:
                own = _searches(batch, dim)
                floor = own["least"].copy()
                for rows, n, _, score in _search(sample, own, same_label, k):
                    floor[rows, n] = np.maximum(floor[rows, n], score[:, -1])  # k vectors reach this at least
                empty = own["least"] > own["most"]
                least = np.where(empty, np.iinfo(np.int64).max, floor).min(1)
                most = np.where(empty, _NONE, own["most"]).max(1)
                reach = tree.reach(own["x"].astype(float), least.astype(float), most.astype(float))
                row, leaf = np.nonzero(reach & ~empty.all(1)[:, None])
                for at in range(0, len(row), 4096):
                    taken = batch.take(pa.array(row[at:at + 4096]))
                    yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(leaf[at:at + 4096])],
                                                     [*batch.schema.names, "leaf"])

        def search(_, vectors, searches):
            own, vectors = _searches(searches, dim), _vectors(vectors, dim)
            out = [[np.zeros(0, np.int64)] for _ in range(4)]
            for rows, n, at, score in _search(vectors, own, same_label, k):
                row, place = np.nonzero(score != _NONE)
                for column, values in zip(out, (own["ids"][rows][row], own["target"][rows, n][row],
                                                vectors["ids"][at[row, place]], score[row, place])):
                    column.append(values)
            return pa.table([np.concatenate(c) for c in out], names=["anchor_id", "target", "found_id", "score"])

        slices = max(1, -(-searches.count() // SLICE))
        unit = ["leaf", "part", "slice"]
        columns = "anchor_id long, label long, vector array<long>, target array<long>, least array<long>, most array<long>"
        sent = (searches.select("anchor_id", "label", "vector", "target", "least", "most")
                .mapInArrow(route, columns + ", leaf long").join(self.parts, "leaf")
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
                .withColumn("slice", F.pmod(F.xxhash64("anchor_id"), F.lit(slices)).cast("int")))
        held = (self.rows.join(self.parts, "leaf")
                .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts")
                .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))))
        found = held.groupBy(*unit).cogroup(sent.groupBy(*unit)).applyInArrow(search, _FOUND)
        order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def labelled_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and the vector with every component x as floor(scale * x).

    Rows take no part if id, label or vector is null, or any component is null or not
    finite.  Of rows that share an id, the one with the least label, then vector, counts.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return (rows.where("vec_id is not null and label is not null and embedding is not null").where(whole)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def hard_negatives(rows: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, most_percent: int = 100, scale: int = 256) -> DataFrame:
    """Negatives for every anchor and positive, the hardest first.

    `rows` has vec_id, label and embedding; see `labelled_vectors` for those that count.
    Anchors are the vectors whose id `every` divides.  Their positives are the most similar
    others of the same label.  Negatives carry another label and reach `least_percent` to
    `most_percent` of the positive's similarity, the inner product; ties go to smaller ids.
    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score; a
    positive without such a negative has no row, and an empty table gives an empty result.
    Shorter vectors count as filled up with zeros; inner products must fit 64 bits.
    """
    index = VectorIndex(labelled_vectors(rows, scale))
    anchors = index.rows.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    bounds = [F.array(F.lit(value).cast("long")) for value in (0, -2**62, 2**62)]
    first = (index.best(anchors.select("*", *(b.alias(n) for b, n in zip(bounds, ("target", "least", "most")))),
                        True, positives)
             .select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
             .checkpoint())
    score = F.col("positive_score").cast("decimal(38,0)")
    windows = first.select("anchor_id", F.struct(
        F.col("positive_id").alias("target"), F.ceil(score * least_percent / 100).cast("long").alias("least"),
        F.floor(score * most_percent / 100).cast("long").alias("most")).alias("w")).groupBy("anchor_id").agg(
        F.collect_list("w").alias("w"))
    windows = windows.select("anchor_id", "w.target", "w.least", "w.most")
    return (index.best(anchors.join(windows, "anchor_id"), False, negatives)
            .join(first.withColumnRenamed("positive_id", "target"), ["anchor_id", "target"])
            .select("anchor_id", F.col("target").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
                    F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
