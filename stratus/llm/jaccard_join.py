"""Near duplicates by word-shingle Jaccard similarity, found with a T-occurrence search.

Two documents link when their shingle sets overlap by a given percentage of their union.
The join runs in three steps, none of which loses a link:

1. Meeting.  Each set is cut into value ranges, a few more than two linked sets can
   differ in, so linked sets agree entirely in at least one range.  Texts that share a
   passage may do so by chance; their parity sketches show how much they differ at
   least, and only documents that can still link stay together.  Those, directly or
   through others, form a cell; most documents are alone.
2. Search.  Within a cell every document queries the inverted lists of its shingles.
   The search (DivideSkip) merges the short lists, keeps documents that occur often
   enough to still reach the required overlap, and probes the long lists for those only.
3. Components of the links.

Documents with equal sets are one entry throughout, so thousands of copies cost one search.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.groups import join_group_totals, pair_units, whole_units
from stratus.llm.vectors import BLANKS, by_row, distinct, mix, shingles, text_buffer, words
from stratus.operators.graph import components

#: Shingles that one search task holds; larger cells are searched block against block.
TASK_SHINGLES = 2_000_000
#: Bytes of sketches that one comparing task holds at once.
TASK_SKETCHES = 8_000_000
#: Longest sketch in bits; beyond it the sketches of very long texts tell less.
LONGEST_SKETCH = 1 << 17


def _sets(column, size: int):
    """The sorted distinct shingles of each text."""
    data, offsets = text_buffer(column)
    for own in by_row(*words(data, offsets, BLANKS), len(column)):
        yield distinct(shingles(own, size))


def _digest(own: np.ndarray) -> bytes:
    return hashlib.blake2b(own.tobytes(), digest_size=16).digest()


def parity_sketch(own: np.ndarray) -> bytes:
    """One bit per bucket of shingles: whether it holds an odd number of them.

    Each shingle that only one of two sets holds changes one bit, so sketches never differ
    in more bits than the sets differ in shingles.  There is about a bit for each shingle.
    """
    bits = min(LONGEST_SKETCH, max(64, 1 << (len(own) - 1).bit_length()))
    odd = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _describe(size: int):
    def run(batches):
        for batch in batches:
            sets = list(_sets(batch.column(1), size))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_digest(s) for s in sets], pa.binary()),
                 pa.array([parity_sketch(s) if len(s) else None for s in sets], pa.binary())],
                ["id", "n_shingles", "same", "sketch"])
    return run


def range_keys(own: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted shingle set; sets that overlap by `percent` of their union share one.

    Sizes are dealt into bands so that linked sets are in the same or neighbouring ones,
    and a set emits keys for its own band and the one below.  For each, d is the most
    shingles in which two linked sets can differ if the smaller is in that band.  A set
    with shingles in more than d ranges agrees with its partner in one of those.  If both
    sets have fewer, they agree in an empty range, so such sets emit keys for these too.
    """
    share, n = percent / 100, len(own)
    if n * 100 < percent * (n + 1) and n < 100 // (101 - percent):
        return np.zeros(0, np.uint64)  # too small to link with any set but an equal one
    width = -math.log(share) * 1.0001 if percent < 100 else 1.0
    band, keys = int(math.log(n) / width), []
    for level in (band - 1, band):
        differ = int((1 - share) / share * math.exp((level + 1) * width) + 1e-6)
        ranges = int(1.08 * differ) + 3
        part = ((own >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        used = part[starts]
        sums = np.add.reduceat(mix(own + np.uint64(1)), starts)
        salt = np.uint64((level + 2) << 32)
        keys.append(mix(sums ^ mix(used + salt)))
        if len(used) <= differ:
            empty = np.setdiff1d(np.arange(ranges, dtype=np.uint64), used)
            keys.append(mix(mix(empty + salt)))
    return np.concatenate(keys)


def _emit_keys(size: int, percent: int, parts: int):
    """Rows (part, keys, ids): the keys of a batch and who holds them, dealt by value.
    Of equal sets in a batch only the least id is sent."""
    def run(batches):
        for batch in batches:
            first: dict[bytes, tuple[int, np.ndarray]] = {}
            for doc, own in zip(batch.column(0).to_pylist(), _sets(batch.column(1), size)):
                if len(own):
                    same = _digest(own)
                    if same not in first:
                        first[same] = doc, range_keys(own, percent)
                    elif doc < first[same][0]:
                        first[same] = doc, first[same][1]
            if not first:
                continue
            key = np.concatenate([k for _, k in first.values()])
            ids = np.repeat(np.array([d for d, _ in first.values()], np.int64), [len(k) for _, k in first.values()])
            order = np.argsort(key, kind="stable")
            key, ids = key[order], ids[order]
            part = ((key >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            rows = [(k, key[i:j].tobytes(), ids[i:j].tobytes())
                    for k, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()),
                 pa.array([r[2] for r in rows], pa.binary())], ["part", "keys", "ids"])
    return run


def _meet(table: pa.Table) -> pa.Table:
    """(cell, id) of the documents that share a key; keys with the same holders make one cell."""
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint64)
    ids = np.frombuffer(b"".join(table.column("ids").to_pylist()), np.int64)
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
    keys, ids = keys[fresh], ids[fresh]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    count = np.diff(np.append(starts, len(keys)))
    cell = np.add.reduceat(mix(ids.astype(np.uint64) + np.uint64(1)), starts)
    starts, count, cell = starts[count > 1], count[count > 1], cell[count > 1]
    cell, one = np.unique(cell, return_index=True)
    return pa.table({"cell": np.repeat(cell, count[one]).view(np.int64), "id": ids[_ranges(starts[one], count[one])]})


def close_links(sizes: np.ndarray, sketches: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose sketches allow an overlap of `percent`."""
    width = min(len(s) for s in sketches)  # a longer sketch folds into a shorter one
    prints = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width // 8), axis=0)
                       for s in sketches])
    links, reached = [], []
    left, rest = np.arange(len(sizes)), prints
    while len(left):
        if not reached:
            reached, left, rest = [int(left[0])], left[1:], rest[1:]
        one = reached.pop()
        differ = np.bitwise_count(rest ^ prints[one]).sum(1, dtype=np.int64)
        near = differ * (100 + percent) <= (100 - percent) * (sizes[left] + sizes[one])
        if near.any():
            found = left[near].tolist()
            links += [(one, other) for other in found]
            reached += found
            left, rest = left[~near], rest[~near]
    return links


def _compare(percent: int):
    """Links of rows (cell, u, v, id, n_shingles, sketch) that arrive sorted by unit."""
    def run(batches):
        for rows, cuts in whole_units(batches):
            ids, sizes = rows.column("id").to_numpy(), rows.column("n_shingles").to_numpy()
            sketches = rows.column("sketch").to_pylist()
            found = [(i + a, i + b) for i, j in zip(cuts[:-1], cuts[1:]) if j - i > 1
                     for a, b in close_links(sizes[i:j], sketches[i:j], percent)]
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])
    return run


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of several runs, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def search_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links of at least `percent` overlap do.

    DivideSkip: a query of n shingles needs an overlap of t = percent * n or more.  Its
    l longest lists are set aside; a partner must then occur at least t - l times in the
    merged short lists, and only such partners are looked up in the long ones.  Partners
    already connected to the query are skipped, as one more link would change nothing.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), sizes)
    _, rank = np.unique(np.concatenate(sets), return_inverse=True)
    postings = np.sort(rank * count + owner)
    lists = np.searchsorted(postings, np.arange(rank.max() + 2) * count)
    begins = np.concatenate(([0], np.cumsum(sizes)))
    group = np.arange(count)
    members = {k: [k] for k in range(count)}
    links = []
    for query in range(count):
        own = rank[begins[query]:begins[query + 1]]
        length = lists[own + 1] - lists[own]
        own, length = own[np.argsort(length, kind="stable")], np.sort(length)
        need = -(-percent * len(own) // 100)
        aside = min(need - 1, int(need / (0.01 * math.log2(length[-1] + 1) + 1)))
        short, long = own[:len(own) - aside], own[len(own) - aside:]
        merged = postings[_ranges(lists[short], length[:len(short)])] % count
        found, times = np.unique(merged[merged < query], return_counts=True)
        keep = times >= need - aside
        order = np.argsort(-times[keep], kind="stable")
        found, times, step = found[keep][order], times[keep][order], 1
        while len(found):
            apart = group[found] != group[query]
            found, times = found[apart], times[apart]
            few, seen = found[:step], times[:step]
            wanted = long[:, None] * count + few[None, :]
            at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
            both = seen + (postings[at] == wanted).sum(0)
            for other in few[100 * both >= percent * (len(own) + sizes[few] - both)]:
                a, b = group[query], group[other]
                if a != b:
                    links.append((query, int(other)))
                    if len(members[a]) < len(members[b]):
                        a, b = b, a
                    group[members[b]] = a
                    members[a] += members.pop(b)
            found, times, step = found[step:], times[step:], min(step * 4, 256)
    return links


def _search(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, sets = [], []
        for doc, own in zip(table.column("id").to_pylist(), _sets(table.column("text"), size)):
            if len(own):
                ids.append(doc)
                sets.append(own)
        links = search_links(sets, percent) if len(sets) > 1 else []
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()),
                         "b": pa.array([ids[b] for _, b in links], pa.int64())})
    return run


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs`.

    A-Z count as a-z and words are runs of other characters than ASCII blanks.  A set
    holds the distinct shingles, or the whole text as one if it has fewer words.
    component_id is the least doc_id that can be reached by links, the document's own
    included.  Texts without words have an empty set and link with nothing.  Rows with a
    null id get a null component; rows that repeat an id count as one document.
    Shingles are compared by 64-bit hashes: an error needs two different shingles of the
    same two documents to collide.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = texts.mapInArrow(_describe(words_per_shingle),
                            "id long, n_shingles long, same binary, sketch binary").checkpoint()
    filled = join_group_totals(sets.where("n_shingles > 0 and id is not null"), ["same"], ["id", "n_shingles"],
                               first=F.min("id")).checkpoint()
    firsts = filled.where("id = first").select("id", "n_shingles").distinct()
    known = texts.where("id is not null")
    met = (known.mapInArrow(_emit_keys(words_per_shingle, percent, parts), "part int, keys binary, ids binary")
           .groupBy("part").applyInArrow(_meet, "cell long, id long").distinct()
           .join(firsts.select("id"), "id", "left_semi").checkpoint())
    sketches = sets.join(met.select("id").distinct(), "id", "left_semi").select("id", "n_shingles", "sketch").distinct()
    beside = pair_units(met.join(sketches.select("id", F.length("sketch").alias("size")), "id"), "size", TASK_SKETCHES)
    near = (beside.join(sketches, "id").select("cell", "u", "v", "id", "n_shingles", "sketch")
            .repartition("cell", "u", "v").sortWithinPartitions("cell", "u", "v")
            .mapInArrow(_compare(percent), "a long, b long"))
    cells = components(near).join(firsts, "id").select("id", "n_shingles", F.col("component").alias("cell"))
    units = pair_units(cells, "n_shingles", TASK_SHINGLES)
    links = (known.join(units, "id").groupBy("cell", "u", "v")
             .applyInArrow(_search(words_per_shingle, percent), "a long, b long"))
    linked = components(links).select(F.col("id").alias("first"), "component")
    classes = filled.select("id", "first").distinct().join(linked, "first", "left")
    return (sets.drop("sketch").join(classes, "id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.coalesce("component", "first", "id").alias("component_id")))


def one_per_group(docs: DataFrame) -> DataFrame:
    """`docs` without near duplicates: of each group the row with the least doc_id stays."""
    groups = near_duplicates(docs)
    dropped = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
