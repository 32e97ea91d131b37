"""Byte-level BPE encoding by backtracking over longest matches, and decoding.

A text is split by the vocabulary's pattern, and every part is encoded on its own.  The
usual encoder merges pairs of a part again and again.  This one uses that a sequence of
tokens is what the merges lead to exactly if every two neighbours are compatible: merged
side by side, both stay whole.  An automaton over the vocabulary, its bytes mapped to the
characters 0 to 255, finds the longest token from each place; where it does not fit the
token before, the next shorter one is tried, and where none fits, the token before is
taken back.  A place that led nowhere is never entered again, so the work stays linear.
"""

from __future__ import annotations

import base64
import functools
import itertools
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split before encoding: short endings, words, numbers, other signs, blanks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts kept with their ids, and pairs kept with their answer, in a worker.
REMEMBERED = 300_000
#: Longer parts, in characters, are not kept.
LONG_PART = 64
#: Characters whose ids are held at once; a longer text makes a batch of its own.
BATCH_CHARACTERS = 1 << 21


def newer_letters() -> str:
    """Letters and digits here that the vocabulary's library does not know yet.

    The two follow different versions of Unicode, and the library splits such characters
    off as other signs.
    """
    everything = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    probe = tiktoken.Encoding("probe", pat_str=r"[\p{L}\p{N}]", special_tokens={},
                              mergeable_ranks={bytes([b]): b for b in range(256)})
    known = set(probe.decode_bytes(probe.encode_ordinary(everything)).decode("utf-8"))
    return "".join(c for c in regex.findall(r"[\p{L}\p{N}]", everything) if c not in known)


class _Memory(dict):
    """Answers of a function by argument; starts anew when it is full."""

    def __init__(self, answer, most: int, keep=lambda _: True):
        super().__init__()
        self.answer, self.most, self.keep = answer, most, keep

    def __missing__(self, key):
        found = self.answer(key)
        if self.keep(key):
            if len(self) >= self.most:
                self.clear()
            self[key] = found
        return found


@functools.lru_cache(4)
def _plain_pattern(pattern: str) -> re.Pattern:
    """A pattern for texts of characters up to U+FFFF, its classes written out.

    The standard library finds the parts in half the time, but does not know the classes.
    """
    characters = "".join(chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000)
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        runs: list[list[int]] = []
        for code in map(ord, regex.findall(name, characters)):
            if runs and runs[-1][1] == code - 1:
                runs[-1][1] = code
            else:
                runs.append([code, code])
        ranges = "".join(f"\\u{first:04x}-\\u{last:04x}" for first, last in runs)
        if name == r"\s":
            pattern = pattern.replace(r"\S", f"[^{ranges}]")
        outside = re.compile(r"(\[[^\]]*\])")
        pattern = "".join(piece.replace(name, ranges if piece.startswith("[") else f"[{ranges}]")
                          for piece in outside.split(pattern))
    return re.compile(pattern)


class ByteCodec:
    """Encoder and decoder for a table of ranks, as in a .tiktoken file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, newer: str = ""):
        self.ranks, self.split = ranks, regex.compile(pattern)
        self.plain = _plain_pattern(pattern) if pattern == PATTERN else None
        self.bytes = {i: token for token, i in ranks.items()}
        self.never = max(self.bytes) + 1
        self.table = pa.array([self.bytes.get(i, b"") for i in range(self.never)], pa.large_binary())
        self.newer = dict.fromkeys(map(ord, newer), "!")
        self.beyond = regex.compile("[" + regex.escape(min(newer)) + "-\U0010FFFF]") if newer else regex.compile(r"(?!)")
        self.parts = _Memory(self._part, REMEMBERED, lambda part: len(part) <= LONG_PART)
        self.pairs = _Memory(self._fits, 3 * REMEMBERED)
        self.halves = _Memory(self._halves, len(ranks))
        self.automaton = ahocorasick.Automaton()
        for token, i in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), i))
        self.automaton.make_automaton()
        #: The longest token that a token begins with, itself left out.
        self.shorter = {i: next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), None)
                        for token, i in ranks.items()}

    def _halves(self, token: int) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes a token; none for a byte or one that no merge makes."""
        parts = [bytes([b]) for b in self.bytes[token]]
        while len(parts) > 2:
            turns = [self.ranks.get(a + b, self.never) for a, b in itertools.pairwise(parts)]
            k = turns.index(min(turns))
            if turns[k] == self.never:
                return None
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return tuple(parts) if len(parts) == 2 else None

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether merging the bytes of two tokens side by side leads back to these two.

        It does unless, at some time, what lies left and right of their border merges before
        both sides have grown on.  Going back in time, the side that was merged last is
        halved; what merges across the border must not come before that.
        """
        left, right = (self.bytes[token] for token in pair)
        ranks, never, limit = self.ranks, self.never, self.never
        a, b = pair
        while True:
            if ranks.get(left + right, never) < limit:
                return False
            before, after = (self.halves[t] if len(x) > 1 else None for t, x in ((a, left), (b, right)))
            if before is None and after is None:
                return len(left) == 1 == len(right)
            if after is None or before is not None and a > b:
                limit, left = a, before[1]
                a = ranks[left]
            else:
                limit, right = b + 1, after[0]
                b = ranks[right]

    def _part(self, part: str) -> bytes:
        """The ids of one part of a text, four bytes each."""
        data = part.encode("utf-8", "replace")
        whole = self.ranks.get(data)
        return array("i", (whole,) if whole is not None else self._backtrack(data)).tobytes()

    def _backtrack(self, data: bytes) -> array:
        longest = array("q", bytes(8 * len(data)))
        for end, (size, token) in self.automaton.iter(data.decode("latin-1")):
            longest[end + 1 - size] = token  # of the tokens from one place the longest ends last
        dead = bytearray(len(data) + 1)
        out, at, token = array("q"), 0, longest[0]
        while at < len(data):
            while token is not None:
                end = at + len(self.bytes[token])
                if not dead[end] and (not out or self.pairs[out[-1], token]):
                    break
                token = self.shorter[token]
            if token is None:  # nothing fits here
                dead[at] = 1
                token = out.pop()
                at -= len(self.bytes[token])
                token = self.shorter[token]
            else:
                out.append(token)
                at = end
                token = longest[at] if at < len(data) else None
        return out

    def _split(self, text: str) -> list[str]:
        if self.newer and not text.isascii() and self.beyond.search(text):
            shape = text.translate(self.newer)
            if shape != text:
                return [text[slice(*found.span())] for found in self.split.finditer(shape)]
        if self.plain and (text.isascii() or len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text)):
            return self.plain.findall(text)
        return self.split.findall(text)

    def packed(self, text: str) -> bytes:
        """The ids of a text, four bytes each."""
        return b"".join(map(self.parts.__getitem__, self._split(text)))

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        return array("i", self.packed(text)).tolist()

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.bytes.__getitem__, ids))

    def decode_lists(self, lists: pa.ListArray) -> pa.LargeBinaryArray:
        """The bytes of every list of ids, looked up for all lists at once."""
        tokens = self.table.take(lists.values)  # its bytes lie in a row, so only the bounds change
        bounds = np.frombuffer(tokens.buffers()[1], np.int64, len(tokens) + 1)[lists.offsets.to_numpy()]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(bounds), tokens.buffers()[2]])


def _lists(ids: list[bytes]) -> pa.ListArray:
    """A column of packed ids."""
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from the content of a .tiktoken file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


@functools.lru_cache(2)
def _codec(ranks: bytes, pattern: str, newer: str) -> ByteCodec:
    """One codec per worker process and vocabulary, kept from task to task."""
    return ByteCodec(read_ranks(ranks), pattern, newer)


def encode_bytes(docs: DataFrame, ranks_file: str, pattern: str = PATTERN, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The ids of every text, and the bytes they decode to: doc_id, ids, decoded.

    Null and empty texts have no ids and no bytes; null ids and repeated rows pass through,
    and other columns are left out.  Bytes that are no UTF-8 count as U+FFFD.  The vocabulary
    is read once, where the job starts, and travels with the tasks (about half a megabyte).
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    newer = newer_letters()

    def run(batches):
        codec = _codec(ranks, pattern, newer)
        for batch in batches:
            begin, held, ids = 0, 0, []
            for k, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                ids.append(codec.packed(text))
                held += len(text)
                if held >= BATCH_CHARACTERS or k + 1 == batch.num_rows:
                    column = _lists(ids)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(begin, len(ids)), column, codec.decode_lists(column)],
                        ["doc_id", "ids", "decoded"])
                    begin, held, ids = k + 1, 0, []

    rows = docs.select(F.col(id_col).alias("doc_id"), F.make_valid_utf8(F.col(text_col)).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded binary")


def byte_round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Checksums of the ids of every document and of what they decode to.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by a space), decoded_sha256;
    odd rows as in `encode_bytes`.
    """
    return encode_bytes(docs, ranks_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
