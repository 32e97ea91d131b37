"""Repeated lines across a corpus, small edits included.

Lines are compared as they are written, but for case and blanks.  Equal lines are one
entry; others repeat a line at a given edit similarity.  Such lines are found by keys:

- blocks of their SimHash, numbers and punctuation evened out: SimHashes that differ in
  up to two bits agree in two of four blocks, whatever the order of the words;
- pieces of the line itself, since edits far apart move a SimHash further: letters changed
  in up to five words leave some pieces of a line with as many words as they were, and
  words put in or left out at one place leave its first or its last half.

Lines that share a key and have nearly the same letter pairs, directly or through others,
form a cell; within a cell the edit similarity decides, and one occurrence of each
connected group stays.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.groups import join_group_totals, pair_units, whole_units
from stratus.llm.vectors import NOT_LETTERS, mix, text_buffer, words
from stratus.operators.graph import components

#: Changed words that leave a piece of the line intact.
CHANGED = 5
#: Lines of fewer words meet in two equal pieces at once, as one would hold few words.
FEW_WORDS = 24
#: Counts of characters that travel with a key, four bits each, and of letter pairs used where lines are compared.
CLASSES, MORE_CLASSES = 16, 256
#: Bytes of a key that travel; a part of the keys is dealt by the others.
KEY_BYTES = 5
#: The greatest length that travels with a key; longer lines count as so long.
LONGEST = (1 << 16) - 1
#: Characters of the lines that are compared with each other at a time; the work grows with their square.
TASK_CHARACTERS = 400_000
#: Characters that lines must share to go on from there after an edit.
RUN = 8
#: Lines and characters of a batch that a task sends on.
BATCH_LINES, BATCH_CHARACTERS = 20_000, 4_000_000
#: Up to so many document ids are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: ASCII digits become 0; other ASCII characters but letters and line breaks, blanks.
_EVEN = bytes(b if b > 127 or chr(b).isalpha() or b == 10 else 48 if chr(b).isdigit() else 32 for b in range(256))
#: The class of a character by its last seven bits; frequent letters are spread over all classes.
_CLASS = np.arange(128) % CLASSES
_CLASS[[ord(c) for c in " etaoinsrhldcumfpgwybvkxjqz"]] = [*range(CLASSES), *range(CLASSES - 1, 4, -1)]
_ASCII = bytes(range(128))
_WORD = re.compile(r"\w+")


def even_text(text: str) -> str:
    """A text without what often differs in repeated lines: numbers as 0, blanks for punctuation."""
    coded = text.lower().encode().translate(_EVEN)
    even = coded.decode()
    for c in set(coded.translate(None, _ASCII).decode()):
        if not c.isalnum() and not c.isspace():
            even = even.replace(c, " ")
    while "00" in even:
        even = even.replace("00", "0")
    return even


def plain_lines(text: str) -> list[str]:
    """The lines of an even text, with single blanks."""
    return [" ".join(line.split()) for line in even_text(text).split("\n")]


def written_lines(text: str) -> list[str]:
    """The lines of a text in the form in which they are compared: lower case, single blanks."""
    return [" ".join(line.split()) for line in text.lower().split("\n")]


def line_words(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(hash, line) of every word; digits count, punctuation does not."""
    return words(*text_buffer(pa.array(lines, pa.string())), NOT_LETTERS)


def simhashes(word: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """A SimHash of 128 bits, as two numbers, of the words of each of n lines."""
    out, starts = np.zeros((n, 2), np.uint64), np.flatnonzero(np.diff(row, prepend=-1))
    if not len(word):
        return out
    half = np.diff(np.append(starts, len(word)))
    width = 16 if half.max() < 1 << 16 else 32  # several bits at once, each counted in so many
    lanes, full = np.uint64(sum(1 << at for at in range(0, 64, width))), np.uint64((1 << width) - 1)
    for part in range(2):
        bits, found = mix(word + np.uint64(part)) if part else word, np.zeros(len(starts), np.uint64)
        for k in range(width):
            sums = np.add.reduceat(bits >> np.uint64(k) & lanes, starts)
            for at in range(0, 64, width):
                ones = (sums >> np.uint64(at) & full).astype(np.int64)
                found |= (2 * ones > half).astype(np.uint64) << np.uint64(k + at)
        out[row[starts], part] = found
    return out


def block_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(key, line) of every two of the four blocks of each line's SimHash; lines without letters have none."""
    plain = even_text("\n".join(lines)).split("\n")
    lettered = np.flatnonzero([bool(line.strip("0 ")) for line in plain])
    blocks = simhashes(*line_words(plain), len(plain))[lettered].view(np.uint32).astype(np.uint64)
    keys = [mix((blocks[:, i] << np.uint64(32) | blocks[:, j]) + mix(np.array([4 * i + j], np.uint64))) for i in range(4) for j in range(i)]
    return np.concatenate(keys), np.tile(lettered, 6)


def piece_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(key, line) of the pieces in which lines with a few edits agree."""
    word, row = line_words(lines)
    count = np.bincount(row, minlength=len(lines))
    begin = np.cumsum(count) - count
    keys, rows = [], []

    def emit(values, own, kind, size):
        keys.append(mix(values ^ mix(np.uint64(kind << 32) + np.atleast_1d(size).astype(np.uint64))))
        rows.append(own)

    # words in their places, for lines of equally many
    place = (np.arange(len(row)) - begin[row]).astype(np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(mix(word + (place << np.uint64(20))), dtype=np.uint64))
    for pieces in range(2, CHANGED + 3):
        own = np.flatnonzero((count == pieces) if pieces < CHANGED + 2 else (count >= pieces) & (count < FEW_WORDS))
        cut = begin[own, None] + count[own, None] * np.arange(pieces + 1) // pieces
        part = sums[cut[:, 1:]] - sums[cut[:, :-1]]
        for i in range(pieces):
            for j in range(i):
                emit(part[:, i] + mix(part[:, j]), own, 8 * i + j, count[own])
    own = np.flatnonzero(count >= FEW_WORDS)
    cut = begin[own, None] + count[own, None] * np.arange(CHANGED + 2) // (CHANGED + 1)
    for i in range(CHANGED + 1):
        emit(sums[cut[:, i + 1]] - sums[cut[:, i]], own, 64 + i, count[own])

    # the first and the last words, in two sizes, for lines of nearly as many
    own = np.flatnonzero(count >= 6)
    level = np.floor(np.log2(count[own] / 2)).astype(np.int64)
    for size in (np.maximum(3, 1 << level), np.maximum(3, 1 << level - 1)):
        for kind, at in ((80, begin[own]), (81, begin[own] + count[own] - size)):
            run = np.repeat(at, size) + _steps(size)
            values = mix(word[run] + (_steps(size).astype(np.uint64) << np.uint64(20)))
            emit(np.add.reduceat(values, np.cumsum(size) - size) if len(own) else values, own, kind, size)

    # both ends of each word, two at a time, for lines of few words
    ends = [(k, f"{a} {b} {pair}") for k in np.flatnonzero((count > 1) & (count < 6)) for a, b, pair in _word_ends(lines[k])]
    emit(_numbers([end for _, end in ends]).view(np.uint64), np.array([k for k, _ in ends], np.int64), 83, 0)

    # the first and the last letters of lines too short for more than one edit, or of one or two words
    short = [(k, line) for k, line in enumerate(lines) if len(line) < 20 or count[k] < 3]
    halves = [(k, side + (line[:size] if side == "<" else line[-size:])) for k, line in short
              for size in {(len(line) - 1) // 2, (len(line) - 2) // 2} if size > 0 for side in "<>"]
    emit(_numbers([half for _, half in halves]).view(np.uint64), np.array([k for k, _ in halves], np.int64), 82, 0)
    return np.concatenate(keys), np.concatenate(rows)


def _word_ends(line: str) -> list[tuple[int, int, str]]:
    """(place, place, text) of every two ends, of up to three letters, of the words of a line."""
    ends = [end for word in _WORD.findall(line) for end in (word[:3], word[-3:])]
    return [(i, j, f"{ends[i]} {ends[j]}") for i in range(len(ends)) for j in range(i) if i - j > 1 or ends[i] != ends[j]]


def _steps(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def pair_counts(lines: list[str], classes: int) -> np.ndarray:
    """How many pairs of neighbouring characters of each line fall in each class, up to 255."""
    code = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(lines)), _sizes(lines))
    pair = (code[:-1] * np.uint32(0x9E3779B1) + code[1:]) * np.uint32(0x85EBCA77) >> np.uint32(32 - (classes - 1).bit_length())
    counts = np.bincount((row[1:] * classes + pair)[row[1:] == row[:-1]], minlength=len(lines) * classes)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, classes)


def outlines(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A number that holds the last four bits of each count of characters, and the length, of each line."""
    size = _sizes(lines)
    code = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    place = np.repeat(np.arange(0, len(lines) * CLASSES, CLASSES), size) + _CLASS[code & np.uint32(127)]
    counts = np.bincount(place, minlength=len(lines) * CLASSES).reshape(-1, CLASSES).astype(np.uint64) & np.uint64(15)
    return (np.bitwise_or.reduce(counts << np.arange(0, 4 * CLASSES, 4, np.uint64), axis=1),
            np.minimum(size, LONGEST).astype(np.uint16))


def may_be_alike(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], similarity: float) -> np.ndarray:
    """Whether the outlines of lines allow the similarity.

    An edit takes away at most one character and adds one.  Of counts known by their last bits
    the least possible difference is taken.
    """
    longest = np.maximum(a[1], b[1]).astype(np.int64)
    most = (1 - similarity) * longest + 1e-6
    shifts = np.arange(0, 4 * CLASSES, 4, np.uint64)
    differ = ((a[0][:, None] >> shifts) - (b[0][:, None] >> shifts) & np.uint64(15)).astype(np.uint8)
    apart = np.abs(a[1].astype(np.int64) - b[1])
    return (np.minimum(differ, 16 - differ).sum(1) <= 2 * most) & (apart <= most) | (longest == LONGEST)


def edits(a: str, b: str, most: float = math.inf) -> int:
    """Levenshtein distance, with one machine word per column of the table (Myers).

    As soon as it must exceed `most`, a number between `most` and the distance is returned.
    """
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for k, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << k
    full, up, down = (1 << len(a)) - 1, (1 << len(a)) - 1, 0
    distance = abs(len(a) - len(b))
    for row, c in enumerate(b, len(a) - len(b)):
        same = places.get(c, 0) | down
        cross = (((same & up) + up) ^ up) | same
        if row >= 0 and not cross >> row & 1:  # on the diagonal that ends in the last cell, where it never falls
            distance += 1
            if distance > most:
                return distance
        more, less = (down | ~(cross | up) & full) << 1 | 1, up & cross
        up = (less << 1 | ~(same | more)) & full
        down = more & same & full
    return distance


def few_edits(a: str, b: str, most: float) -> bool:
    """Whether `most` edits are seen to be enough, if all between the runs that both lines share is replaced."""
    i = j = 0
    while True:
        start = _shared(a[i:], b[j:])
        i, j = i + start, j + start
        if max(len(a) - i, len(b) - j) <= most:
            return True
        for skip in range(2, min(int(most), len(a) - i - RUN) + 1, 2):
            at = b.find(a[i + skip:i + skip + RUN], max(j, j + skip - RUN), j + skip + 2 * RUN)
            if at >= 0:
                break
        else:
            return False
        while skip and at > j and a[i + skip - 1] == b[at - 1]:
            skip, at = skip - 1, at - 1
        most -= max(skip, at - j)
        if most < 0:
            return False
        i, j = i + skip, at


def _shared(a: str, b: str) -> int:
    """The number of characters with which both begin."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _runs(line: str) -> np.ndarray:
    """How many runs of four characters fall in each of 4096 classes."""
    code = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64)
    run = code[:-3] | code[1:-2] << np.uint64(16) | code[2:-1] << np.uint64(32) | code[3:] << np.uint64(48)
    return np.bincount((mix(run) >> np.uint64(52)).astype(np.int64), minlength=4096)


def alike(a: str, b: str, similarity: float) -> bool:
    """Whether the edits between two lines are at most 1 - similarity of the longer one."""
    most = (1 - similarity) * max(len(a), len(b))
    if abs(len(a) - len(b)) > most:
        return False
    start = _shared(a, b)
    a, b = a[start:], b[start:]
    end = _shared(a[::-1], b[::-1])
    a, b = a[:len(a) - end], b[:len(b) - end]
    longest = max(len(a), len(b))
    if longest <= most:
        return True
    if few_edits(a, b, most):
        return True
    # an edit changes at most four runs of four characters, so similar lines share the others
    least = longest - 3 - 4 * most
    if least > 0 and (min(len(a), len(b)) < 4 or np.minimum(_runs(a), _runs(b)).sum() < least):
        return False
    return edits(a, b, most) <= most


def _digest(line: str) -> bytes | None:
    return hashlib.blake2b(line.encode(), digest_size=16).digest() if line else None


def _numbers(lines: list[str]) -> np.ndarray:
    """The first eight bytes of each line's digest as a number."""
    return np.frombuffer(b"".join(_digest(line)[:8] for line in lines), ">i8").astype(np.int64)


def _lines(batches):
    """(documents, places, lines) of bounded size."""
    for batch in batches:
        docs, places, lines, held = [], [], [], 0
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = written_lines(text.as_py() or "")
            for at in range(0, len(own), BATCH_LINES):
                part = own[at:at + BATCH_LINES]
                docs += [doc] * len(part)
                places += range(at, at + len(part))
                lines += part
                held += sum(map(len, part))
                if len(lines) >= BATCH_LINES or held >= BATCH_CHARACTERS:
                    yield docs, places, lines
                    docs, places, lines, held = [], [], [], 0
        if lines:
            yield docs, places, lines


def _places(**columns):
    """doc_id, line and same (a hash of the line, null if empty) of every line, and more
    `columns`: functions of a list of lines."""
    def run(batches):
        for docs, places, lines in _lines(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(places, pa.int64()), pa.array(map(_digest, lines), pa.binary()),
                 *(pa.array(column(lines)) for column in columns.values())], ["doc_id", "line", "same", *columns])
    return run


def _keys(least: int, parts: int):
    """The keys of all lines of at least `least` characters, dealt by value, with outlines and ids."""
    def run(batches):
        for _, _, lines in _lines(batches):
            lines = list(dict.fromkeys(line for line in lines if len(line) >= least))
            if not lines:
                continue
            columns = *outlines(lines), _numbers(lines)
            keys, row = map(np.concatenate, zip(block_keys(lines), piece_keys(lines)))
            order = np.argsort(keys)
            keys, row = keys[order], row[order]
            part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            columns = [keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES], *(c[row] for c in columns)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(parts), pa.int32()),
                 *(pa.array([c[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary()) for c in columns)],
                ["part", "keys", "marks", "sizes", "ids"])
    return run


def _tops(root: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Follow `root` from some places to the ends, and shorten the ways."""
    up = root[at]
    while ((further := root[up]) != up).any():
        root[at] = up = further
    return up


def _meet(similarity: float):
    """Links (a, b) that connect the lines of one key whose outlines are close enough."""
    def run(table: pa.Table) -> pa.Table:
        short, marks, sizes, ids = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (
            ("keys", np.uint8), ("marks", np.uint64), ("sizes", np.uint16), ("ids", np.int64)))
        keys = np.zeros((len(ids), 8), np.uint8)
        keys[:, :KEY_BYTES] = short.reshape(-1, KEY_BYTES)
        keys = keys.view("<u8").ravel()
        order = np.lexsort((ids, keys))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (keys[order[1:]] != keys[order[:-1]]) | (ids[order[1:]] != ids[order[:-1]])
        order = order[fresh]
        keys = keys[order]
        shared = np.zeros(len(keys) + 1, bool)
        shared[1:-1] = keys[1:] == keys[:-1]
        shared = shared[1:] | shared[:-1]
        order, keys = order[shared], keys[shared]
        ids, marks, sizes = ids[order], marks[order], sizes[order]
        links, step = [np.zeros((2, 0), np.int64)], 1
        here, root = np.arange(len(keys)), np.arange(len(keys))
        while len(here := here[here + step < len(keys)]) and len(here := here[keys[here] == keys[here + step]]):
            one, two = _tops(root, here), _tops(root, here + step)
            apart = one != two  # lines that are linked through others need no link
            near, one, two = here[apart], one[apart], two[apart]
            other = near + step
            found = may_be_alike((marks[near], sizes[near]), (marks[other], sizes[other]), similarity)
            links.append(np.stack([ids[near[found]], ids[other[found]]]))
            root[np.maximum(one, two)[found]] = np.minimum(one, two)[found]
            step += 1
        return pa.table(dict(zip("ab", np.unique(np.concatenate(links, axis=1), axis=1))))
    return run


def _verify(similarity: float):
    """Links (a, b) that connect the similar lines of each unit; rows arrive sorted by unit.

    Most units hold two or three lines, so many are taken at once.

    Lines gather in stars around a first line each, so that thousands of near copies need one
    comparison each; lines of different stars are compared only where the stars' distance
    and width, measured in letter pairs, leave room for a similar pair.
    """
    def similar(ids: list[int], lines: list[str]) -> list[tuple[int, int]]:
        if len(lines) == 2:
            return [tuple(ids)] if alike(*lines, similarity) else []
        counts, size, links = pair_counts(lines, MORE_CLASSES), _sizes(lines), []
        group, star = np.arange(len(lines)), np.full(len(lines), -1)

        def apart(line, others):
            return np.abs(counts[others].astype(np.int16) - counts[line]).sum(-1, dtype=np.int64)

        def room(longest):  # an edit takes away at most two pairs and adds two
            return 4 * (1 - similarity) * longest + 1e-6

        def link(line, others):
            """Compare a line with others, those of its own group left out."""
            for other in others:
                if group[other] != group[line] and alike(lines[line], lines[other], similarity):
                    links.append((ids[line], ids[other]))
                    group[group == group[other]] = group[line]
                    yield other

        rest, stars = np.arange(len(lines)), []
        while len(rest):
            first, rest = rest[0], rest[1:]
            distance = apart(first, rest)
            near = distance <= room(np.maximum(size[rest], size[first]))
            own = np.fromiter(link(first, rest[near]), np.int64)
            star[first] = star[own] = len(stars)
            if len(own):
                others = star[rest] < 0
                width = distance[~others].max()
                reach = distance[others] - width <= room(np.maximum(size[rest[others]], size[own].max()))
                stars.append((own, rest[others][reach]))
                rest = rest[others]
            else:
                stars.append((own, own))
        for own, others in stars:
            for line in own:
                others = others[group[others] != group[line]]
                if not len(others):
                    break
                near = apart(line, others) <= room(np.maximum(size[others], size[line]))
                for _ in link(line, others[near]):
                    pass
        return links

    def run(batches):
        for rows, cuts in whole_units(batches):
            ids, lines = rows.column("id").to_pylist(), rows.column("written").to_pylist()
            found = [link for i, j in zip(cuts[:-1], cuts[1:]) if j - i > 1 for link in similar(ids[i:j], lines[i:j])]
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def _sizes(lines: list[str]) -> np.ndarray:
    return np.fromiter(map(len, lines), np.int64, len(lines))


def _written(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, written) of the `wanted` lines (id, same, first), from the documents that hold them."""
    holders = wanted.select(F.col("first.doc_id").alias("holder")).distinct()
    if holders.count() <= BROADCAST_IDS:
        holders = F.broadcast(holders)
    return (texts.join(holders, F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
            .mapInArrow(_places(written=list), "doc_id long, line long, same binary, written string")
            .join(wanted.select("id", "same", "first"), "same")
            .where(F.col("first").eqNullSafe(F.struct("doc_id", "line"))).select("id", "written"))


def repeated_lines(docs: DataFrame, similarity: float = 0.9) -> DataFrame:
    """One row per line: doc_id, line (from 0), keep_doc, keep_line, copies and kept.

    keep_doc and keep_line name the first occurrence, by doc_id and line, of the line's
    group; copies counts the occurrences of the line itself.  Lines too short for one edit at
    the similarity repeat only equal ones; empty lines always stay.  Null texts are one empty
    line, null ids come first, and rows that repeat an id count as further occurrences.
    """
    least = math.ceil(1 / (1 - similarity) - 1e-6) if similarity < 1 else 1
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts, form = docs.select(F.col("doc_id").cast("long"), "text"), "doc_id long, line long, same binary"
    lines = texts.mapInArrow(_places(size=_sizes), form + ", size long").checkpoint()
    place = F.struct("doc_id", "line")
    distinct = (lines
                .where("same is not null").groupBy("same", "size")
                .agg(F.min(place).alias("first"), F.count("*").alias("copies"))
                .withColumn("id", F.conv(F.hex(F.substring("same", 1, 8)), 16, -10).cast("long")).checkpoint())
    pairs = (texts.mapInArrow(_keys(least, parts), "part int, keys binary, marks binary, sizes binary, ids binary")
             .groupBy("part").applyInArrow(_meet(similarity), "a long, b long"))
    cells = (components(pairs).withColumnRenamed("component", "cell")
             .join(distinct.select("id", "same", "first", "size"), "id").checkpoint())
    links = (_written(texts, cells).join(pair_units(cells.select("id", "cell", "size"), "size", TASK_CHARACTERS), "id")
             .select("cell", "u", "v", "id", "written").repartition(parts, "cell", "u", "v").sortWithinPartitions("cell", "u", "v")
             .mapInArrow(_verify(similarity), "a long, b long"))
    groups = distinct.select("id", "same", "first", "copies").join(components(links), "id", "left")
    keep = join_group_totals(groups.withColumn("component", F.coalesce("component", "id")), ["component"],
                             ["same", "copies"], keep=F.min("first"))
    return (lines.select("doc_id", "line", "same").join(keep, "same", "left")
            .select("doc_id", "line", F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_doc"),
                    F.coalesce("keep.line", "line").alias("keep_line"), F.coalesce("copies", F.lit(1)).alias("copies"),
                    (F.col("keep").isNull() | F.col("keep").eqNullSafe(place)).alias("kept")))
