"""Cross-entropy difference: how much more a text looks like a target corpus than like all.

Two n-gram models of the same order are counted, one on the target documents and one on
all.  Each gives the probability of a word after the words before it and backs off to the
same word frequencies.  The weight of the back-off is in proportion to the model's size, so
an n-gram that neither has seen costs the same under both.  A document's score is the mean over its n-grams of the loss under the target model less
the loss under the background model: the lower, the closer to the target.

The counts are never gathered in one place.  Documents send their n-grams and histories,
dealt by value, to tasks that each count a part of the vocabulary and answer with that part's
losses for each document; the answers are added up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.vectors import NOT_LETTERS, by_row, mix, shingles, text_buffer, words

#: Occurrences of a history that weigh as much as the back-off, in the model of all documents.
BACK_OFF = 5.0
#: Word frequencies are kept in so many classes of words, whatever the vocabulary.
CLASSES = 1 << 20
#: Documents of a block; their places fit in 15 bits.
BLOCK = 10_000
_FIRST = np.uint16(1 << 15)


def _classes(word: np.ndarray) -> np.ndarray:
    return (word & np.uint64(CLASSES - 1)).astype(np.int64)


def _frequencies(rows: DataFrame) -> tuple[np.ndarray, float]:
    """The frequency of each class of words, and the target's share of all words."""
    def count(batches):
        for batch in batches:
            word, row = words(*text_buffer(batch.column(1)), NOT_LETTERS)
            target = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)[row]
            kind, place = np.unique(_classes(word), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(kind), pa.array(np.bincount(place, minlength=len(kind)).astype(np.int64)),
                 pa.array(np.bincount(place, target, minlength=len(kind)).astype(np.int64))], ["kind", "n", "target"])

    table = (rows.mapInArrow(count, "kind long, n long, target long").groupBy("kind")
             .agg(F.sum("n").alias("n"), F.sum("target").alias("target")).toArrow())
    kind, n, target = (table.column(c).to_numpy() for c in ("kind", "n", "target"))
    frequency = np.zeros(CLASSES, np.float32)
    frequency[kind] = n / max(n.sum(), 1)
    return frequency, max(float(target.sum()), 1e-3) / max(float(n.sum()), 1.0)


def _events(own: np.ndarray, order: int, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text with the frequency of their last words, then their histories with -1."""
    gram = shingles(own, order)
    before = shingles(own[:-1], order - 1) if order > 1 and len(own) > 1 else np.zeros(len(gram), np.uint64)
    return (np.concatenate([gram, mix(before ^ np.uint64(0x5BD1E995))]),
            np.concatenate([frequency[_classes(own[len(own) - len(gram):])], np.full(len(gram), -1, np.float32)]))


def _deal(order: int, parts: int, frequency):
    """Per block of documents and part of the vocabulary, the n-grams and who holds them."""
    def blocks(batches):
        number = 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                yield TaskContext.get().partitionId() << 32 | number, batch.slice(at, BLOCK)
                number += 1

    starts = np.array([-(-(k << 32) // parts) << 32 for k in range(parts)], np.uint64)

    def run(batches):
        for name, batch in blocks(batches):
            data, offsets = text_buffer(batch.column(1))
            own = [_events(w, order, frequency.value) for w in by_row(*words(data, offsets, NOT_LETTERS), batch.num_rows)]
            gram, prior = (np.concatenate(x) for x in zip(*own))
            doc = np.repeat(np.arange(len(own), dtype=np.uint16), [len(w) for w, _ in own])
            del own  # a block has millions of n-grams, so no list is held longer than needed
            sort = np.argsort(gram)
            gram, prior, doc = gram[sort], prior[sort], doc[sort]
            del sort
            first = np.ones(len(gram), bool)
            first[1:] = gram[1:] != gram[:-1]
            doc[first] |= _FIRST
            cuts = np.append(np.searchsorted(gram, starts), len(gram))
            target = np.packbits(batch.column(2).to_numpy(zero_copy_only=False).astype(bool)).tobytes()
            rows = [(gram[i:j][first[i:j]].tobytes(), prior[i:j][first[i:j]].tobytes(), doc[i:j].tobytes()) for i, j in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(parts), pa.int32()), pa.array([name] * parts, pa.int64()),
                 pa.array([batch.num_rows] * parts, pa.int32()), pa.array([target] * parts, pa.binary()),
                 *(pa.array(column, pa.binary()) for column in zip(*rows)),
                 pa.array([batch.column(0).to_pylist()] + [None] * (parts - 1), pa.list_(pa.int64()))],
                ["part", "block", "docs", "target", "grams", "priors", "holders", "ids"])
    return run


def _count(share: float):
    """`share` is the target's part of all words."""
    def run(table: pa.Table) -> pa.Table:
        """Count one part of the vocabulary and sum each document's losses over it."""
        rows = table.to_pylist()
        grams = [np.frombuffer(r["grams"], np.uint64) for r in rows]
        known, rank = np.unique(np.concatenate(grams), return_inverse=True)
        ends = np.cumsum([len(g) for g in grams])
        everywhere, within, held = np.zeros(len(known)), np.zeros(len(known)), []
        for row, end, own in zip(rows, ends, grams):
            holders = np.frombuffer(row["holders"], np.uint16)
            place = rank[end - len(own):end][np.cumsum(holders >= _FIRST) - 1] if len(own) else np.zeros(0, np.int64)
            doc = (holders & ~_FIRST).astype(np.int64)
            target = np.unpackbits(np.frombuffer(row["target"], np.uint8), count=row["docs"])[doc]
            everywhere += np.bincount(place, minlength=len(known))
            within += np.bincount(place, target, minlength=len(known))
            prior = np.frombuffer(row["priors"], np.float32).astype(float)
            held.append((place, doc, target, prior[np.cumsum(holders >= _FIRST) - 1] if len(own) else prior))
        sums = []
        for row, (place, doc, target, prior) in zip(rows, held):
            # an occurrence does not speak for itself
            back = BACK_OFF * np.abs(prior)
            loss = np.sign(prior) * (np.log(everywhere[place] - 1 + back) - np.log(within[place] - target + share * back))
            both = np.stack([np.bincount(doc, loss, minlength=row["docs"]), np.bincount(doc, prior > 0, minlength=row["docs"])])
            sums.append(both.astype(np.float32).tobytes())
        return pa.table({"block": table.column("block"), "sums": pa.array(sums, pa.binary()), "ids": table.column("ids")})
    return run


def _add(table: pa.Table) -> pa.Table:
    ids = next(i for i in table.column("ids").to_pylist() if i is not None)
    loss, count = sum(np.frombuffer(s, np.float32).astype(float).reshape(2, -1)
                      for s in table.column("sums").to_pylist())
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_grams": pa.array(count.astype(np.int64)),
                     "difference": pa.array(np.divide(loss, count, out=np.zeros(len(loss)), where=count > 0))})


def cross_entropy_difference(docs: DataFrame, order: int = 2) -> DataFrame:
    """doc_id, n_grams and difference for rows (doc_id, text, target).

    Words are runs of letters and digits; a text with fewer words than `order` is one
    n-gram.  Texts without words score 0.  A null target means false.  Every row is
    scored, repeated ids and null ids too.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("target", F.lit(False)).alias("target"))
    frequency, share = _frequencies(rows)
    dealt = (rows.sortWithinPartitions("doc_id", "text")  # a task that runs again makes the same blocks
             .mapInArrow(_deal(order, parts, docs.sparkSession.sparkContext.broadcast(frequency)), "part int, block long, docs int, target binary, grams binary, priors binary, "
                                              "holders binary, ids array<long>"))
    sums = dealt.groupBy("part").applyInArrow(_count(share), "block long, sums binary, ids array<long>")
    return sums.groupBy("block").applyInArrow(_add, "doc_id long, n_grams long, difference double")
