"""Words and shingles of many texts at once, as 64-bit hashes in numpy arrays.

A batch of texts arrives from Spark as one Arrow buffer.  The helpers here find the
words of the whole buffer with a few array operations instead of a loop over words,
in slices of about a megabyte, so memory stays bounded however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: ASCII blanks: space and the control characters from tab to carriage return.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
#: Blanks and ASCII punctuation; letters, digits and all non-ASCII bytes make words.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, np.uint64)
_FOLDED = _CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_BASE = 0x9E3779B97F4A7C15 | 1
_SLICE = 1 << 20
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and their inverses, for n positions."""
    if len(_powers[0]) < n:
        size = max(n, _SLICE + (1 << 16))
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string column and the offsets of its rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray,
          between: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every word, in order; A-Z count as a-z."""
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at, total = 0, len(data)
    while at < total:
        end = min(total, at + _SLICE)
        while end < total and not between[data[end]] and end not in offsets[
                np.searchsorted(offsets, end):np.searchsorted(offsets, end) + 1]:
            # a slice ends between two words: at a blank or where a text begins
            window = data[end:end + 4096]
            blank = np.flatnonzero(between[window])
            text = offsets[np.searchsorted(offsets, end)]
            end = min(end + (int(blank[0]) if len(blank) else len(window)), int(text))
        part = data[at:end]
        power, inverse = _tables(len(part) + 1)
        solid = ~between[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[0] = edge[-1] = True
        inner = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        edge[inner] = True
        before = np.concatenate(([False], solid[:-1])) & ~edge[:-1]
        after = np.concatenate((solid[1:], [False])) & ~edge[1:]
        start = np.flatnonzero(solid & ~before)
        stop = np.flatnonzero(solid & ~after) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_FOLDED[part] * power[:len(part)], out=sums[1:])
        hashes.append(mix((sums[stop] - sums[start]) * inverse[start]))
        rows.append(np.searchsorted(offsets, start + at, "right") - 1)
        at = end
    return np.concatenate(hashes), np.concatenate(rows)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` words of one text; fewer words make one run."""
    if not len(hashes):
        return hashes
    width = min(size, len(hashes))
    out = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[k:len(hashes) - width + 1 + k]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; for many short arrays faster than np.unique."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def by_row(hashes: np.ndarray, rows: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """The word hashes of each of n rows."""
    ends = np.searchsorted(rows, np.arange(n + 1))
    for k in range(n):
        yield hashes[ends[k]:ends[k + 1]]
