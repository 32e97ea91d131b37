"""Benchmark passages in a corpus, found with SimHash windows.

Every window that is as long as a benchmark item gets two 64-bit SimHashes of its word
shingles, one with equal weights and one in which shingles of many items count less.  An index of the items' fingerprints, cut into four blocks, returns every
item within the Hamming radius: if two fingerprints differ in r bits, one of the blocks
differs in a quarter of r at most, and the index lists all such neighbours.  The exact
similarity of the shingles then decides, weighted or not, whichever is larger: changed
boilerplate does not hide an item, and neither does a passage that many items share.

A window that shares no shingle with any item has similarity zero, so only windows
around shared shingles are fingerprinted.  A text shorter than an item is one window,
compared with that item as a whole.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.vectors import NOT_LETTERS, by_row, distinct, shingles, text_buffer, words

WORDS = 5
#: Bits in which fingerprints may differ: three standard deviations above what a
#: similarity of 0.8 gives on average (10 of 64 bits).
RADIUS = 19
#: Items searched at once; a larger benchmark takes several passes over the corpus.
ITEMS = 1000


def _near(radius: int) -> np.ndarray:
    """All 16-bit values with at most `radius` bits set."""
    return np.array([sum(1 << b for b in bits) for r in range(radius + 1)
                     for bits in itertools.combinations(range(16), r)], np.int64)


def fingerprints(own: np.ndarray, weight: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every run of `size` shingles."""
    bits = np.unpackbits(own.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(own) + 1, 64))
    np.cumsum((bits * 2.0 - 1) * weight[:, None], axis=0, out=sums[1:])
    signs = sums[size:] - sums[:-size] > 0
    return np.packbits(signs, axis=1, bitorder="little").view("<u8").ravel()


def _sequences(column) -> list[np.ndarray]:
    """The shingles of each text in order; none for texts of fewer than `WORDS` words."""
    return [shingles(own, WORDS) if len(own) >= WORDS else own[:0]
            for own in by_row(*words(*text_buffer(column), NOT_LETTERS), len(column))]


def shared_shingles(items: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that several items hold, in ascending order, and how many items hold each."""
    def held(batches):
        for batch in batches:
            for own in _sequences(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(distinct(own).view(np.int64))], ["shingle"])

    rows = items.select("text").mapInArrow(held, "shingle long").groupBy("shingle").count().where("count > 1").toArrow()
    shingle, count = (rows.column(c).to_numpy() for c in ("shingle", "count"))
    order = np.argsort(shingle.view(np.uint64))
    return shingle.view(np.uint64)[order], count[order]


class ItemIndex:
    """Shingles, weights and fingerprints of up to `ITEMS` benchmark items.

    `shared` and `counts` are the `shared_shingles` of the whole benchmark.
    """

    def __init__(self, items: list[tuple[object, str]], shared: np.ndarray, counts: np.ndarray):
        sets = _sequences(pa.array([text for _, text in items], pa.string()))
        self.items = [k for k, s in enumerate(sets) if len(s)]
        self.ids, self.sets = [items[k][0] for k in self.items], [sets[k] for k in self.items]
        held = np.concatenate([np.unique(s) for s in self.sets]) if self.sets else np.zeros(0, np.uint64)
        self.known = np.unique(held)
        #: A shingle that many items share says less about any of them.
        self.shared, self.weight = shared, 1.0 / np.sqrt(counts)
        self.filter = np.zeros(1 << 20, bool)
        self.filter[(self.known & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        self.sizes = np.array([len(s) for s in self.sets])
        #: Each item's shingles with its size: what windows a shared shingle can be part of.
        different = [len(np.unique(s)) for s in self.sets]
        self.held, self.held_size = held, np.repeat(self.sizes, different)
        self.held_item = np.repeat(np.arange(len(self.sets)), different)
        self.held_weight = self.weigh(held)
        #: Fingerprints and their index for each way to weigh shingles.
        self.tables = [(weigh, *self._table(weigh)) for weigh in ((self.equal, self.weigh) if len(shared) else (self.equal,))]

    def _table(self, weigh) -> tuple[np.ndarray, list]:
        prints = np.array([fingerprints(s, weigh(s), len(s))[0] for s in self.sets], np.uint64)
        near, blocks = _near(RADIUS // 4), []
        for k in range(4):
            value = (prints >> np.uint64(16 * k)).astype(np.int64) & 0xFFFF
            neighbours = (value[:, None] ^ near[None, :]).ravel()
            order = np.argsort(neighbours, kind="stable")
            blocks.append((np.searchsorted(neighbours[order], np.arange((1 << 16) + 1)),
                           (order // len(near)).astype(np.int32)))
        return prints, blocks

    def contains(self, own: np.ndarray) -> np.ndarray:
        """Which shingles occur in an item."""
        maybe = self.filter[(own & np.uint64((1 << 20) - 1)).astype(np.int64)]
        some = own[maybe]
        maybe[maybe] = self.known[np.minimum(np.searchsorted(self.known, some), len(self.known) - 1)] == some
        return maybe

    @staticmethod
    def equal(own: np.ndarray) -> np.ndarray:
        return np.ones(len(own))

    def weigh(self, own: np.ndarray) -> np.ndarray:
        if not len(self.shared):
            return self.equal(own)
        at = np.minimum(np.searchsorted(self.shared, own), len(self.shared) - 1)
        return np.where(self.shared[at] == own, self.weight[at], 1.0)

    def candidates(self, prints: np.ndarray, size: int, own_prints: np.ndarray, blocks: list) -> np.ndarray:
        """(window, item) pairs of items of `size` shingles within the radius."""
        pairs = []
        for k, (starts, items) in enumerate(blocks):
            value = (prints >> np.uint64(16 * k)).astype(np.int64) & 0xFFFF
            count = starts[value + 1] - starts[value]
            window = np.repeat(np.arange(len(prints)), count)
            at = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(starts[value], count)
            item = items[at]
            fits = self.sizes[item] == size
            window, item = window[fits], item[fits]
            fits = np.bitwise_count(prints[window] ^ own_prints[item]) <= RADIUS
            pairs.append(np.stack([window[fits], item[fits]], 1))
        return np.unique(np.concatenate(pairs), axis=0)

    def similarity(self, window: np.ndarray, item: int) -> float:
        """The shared shingles' part of all, each once: by number or by weight, whichever is larger.

        By weight, a shingle that the item lacks counts no more than the item's own do on average.
        """
        window, own = distinct(window), distinct(self.sets[item])
        both = np.isin(own, window, assume_unique=True)
        plain = both.sum() / (len(window) + len(own) - both.sum())
        weight = self.weigh(own)
        others = np.minimum(self.weigh(np.setdiff1d(window, own, assume_unique=True)), weight.mean()).sum()
        return float(max(plain, weight[both].sum() / (weight.sum() + others)))

    def longer(self, own: np.ndarray, least: float) -> list[tuple[int, int, float]]:
        """(item, 0, similarity) of the items that are longer than a text and similar to all of it."""
        found, able = np.isin(self.held, own), np.zeros(len(self.sets), bool)
        for weight in (self.equal(self.held), self.held_weight):  # no similarity is above the part of the item that is found
            able |= np.bincount(self.held_item, weight * found) >= (least - 1e-9) * np.bincount(self.held_item, weight)
        items = np.flatnonzero(able & (self.sizes > len(own))).tolist()
        return [(item, 0, similar) for item in items if (similar := self.similarity(own, item)) >= least]

    def search(self, own: np.ndarray, hits: np.ndarray, least: float) -> list[tuple[int, int, float]]:
        """(item, first word, similarity) of the best window for each item found in a text."""
        best: dict[int, tuple[float, int]] = {}
        reach = int(self.sizes.max())
        for zone in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * reach) + 1):
            begin, end = max(0, int(zone[0]) - reach), min(len(own), int(zone[-1]) + reach + 1)
            part = own[begin:end]
            weights = [weigh(part) for weigh, *_ in self.tables]
            for size in np.unique(self.held_size[np.isin(self.held, own[zone])]).tolist():
                if size > len(part):
                    continue
                pairs = [self.candidates(fingerprints(part, weight, size), size, *table)
                         for weight, (_, *table) in zip(weights, self.tables)]
                for window, item in np.unique(np.concatenate(pairs), axis=0).tolist():
                    if best.get(item, (0,))[0] < 1:
                        similar = self.similarity(part[window:window + size], item)
                        if similar >= least and similar > best.get(item, (0,))[0]:
                            best[item] = similar, begin + window
        found = [(item, at, similar) for item, (similar, at) in best.items()]
        return found + self.longer(own, least) if len(own) < reach else found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words) of every benchmark passage found.

    Words are runs of letters and digits, A-Z as a-z, so case, blanks and punctuation
    make no difference.  Each document and item is listed once, with its best window.
    Null and empty texts hold nothing; items of fewer than five words are not searched,
    as they occur in any text; rows that repeat an id are searched one by one.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    slices = max(1, math.ceil(items.count() / ITEMS))
    rows = docs.select("doc_id", "text")
    ids, item_ids = (t.schema[c].dataType.simpleString() for t, c in ((rows, "doc_id"), (items, "item_id")))
    numbered = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)))
    found, shared = None, shared_shingles(items)
    for k in range(slices):
        index = ItemIndex([tuple(r) for r in numbered.where(F.col("part") == k).select("item_id", "text").collect()], *shared)
        part = rows.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(index), similarity),
                               f"doc_id {ids}, item_id {item_ids}, similarity double, first_word long, n_words long")
        found = part if found is None else found.union(part)
    return found


def _search(index, least: float):
    def run(batches):
        items = index.value
        for batch in batches:
            if not items.sets:
                continue
            data, offsets = text_buffer(batch.column(1))
            rows, found = [], []
            for k, own in enumerate(by_row(*words(data, offsets, NOT_LETTERS), batch.num_rows)):
                if len(own) < WORDS:
                    continue
                own = shingles(own, WORDS)
                hits = np.flatnonzero(items.contains(own))
                for item, at, similar in items.search(own, hits, least) if len(hits) else ():
                    rows.append(k)
                    found.append((items.ids[item], similar, at, min(int(items.sizes[item]), len(own)) + WORDS - 1))
            if rows:
                item, similar, at, length = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(item), pa.array(similar), pa.array(at, pa.int64()),
                     pa.array(length, pa.int64())], ["doc_id", "item_id", "similarity", "first_word", "n_words"])
    return run


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no benchmark passage, all columns kept."""
    leaks = benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
