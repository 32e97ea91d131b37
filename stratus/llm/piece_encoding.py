"""SentencePiece BPE encoding by a table of last tokens, and decoding.

The usual encoder merges pairs again and again.  This one reads a text once.  For every
prefix there is exactly one token that its encoding can end with: the token must end
there, and it must be compatible with the last token of the prefix before it, that is,
merging the two side by side leaves both whole.  An automaton over the vocabulary finds
the tokens that end at each place, the table stores the one that fits, and walking the
table backwards from the end yields the ids.
"""

from __future__ import annotations

import hashlib
import os
import re
import threading
from contextlib import contextmanager

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words kept with their ids in a worker, twice this many at most.
REMEMBERED = 200_000
#: Seconds after its last task in which a worker still remembers words.
IDLE_SECONDS = 3.0
#: Texts whose ids are held at once.
ROWS = 500
#: Latin letters, other characters, or blanks at the end; blanks before a run belong to it.
_RUNS = re.compile("( *[A-Za-zÀ-ɏ]+| *[^ A-Za-zÀ-ɏ]+| +)")


class _Remembered(dict):
    """Results of a function by argument.  Beyond `limit` those not used lately go."""

    def __init__(self, function, limit: int):
        super().__init__()
        self.function, self.limit, self.older = function, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
            if not isinstance(key, int) and len(key) > 64:
                return value
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class PieceCodec:
    """Encoder and decoder of one BPE model with byte fallback and no text rewriting."""

    def __init__(self, model_file: str | None = None, model: bytes | None = None):
        lib = sentencepiece.SentencePieceProcessor(model_file=model_file, model_proto=model)
        ids = range(lib.get_piece_size())
        self.bytes = {i: int(lib.id_to_piece(i)[3:5], 16) for i in ids if lib.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.unknown = lib.unk_id()
        plain = [i for i in ids if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))]
        self.surface = {i: lib.id_to_piece(i).replace(SPACE, " ") for i in plain}
        self.surface[self.unknown] = " ⁇ "
        self.piece = {self.surface[i]: i for i in plain}
        #: When a pair merges: higher scores first.
        self.turn = {i: -lib.get_score(i) for i in plain}
        self.halves = {}
        self.fits = _Remembered(lambda pair: self._compatible(pair >> 32, pair & 0xFFFFFFFF), 4 * REMEMBERED)
        #: Words (their first blank left out) and runs: (ids joined by commas, text).
        self.words, self.runs = _Remembered(self._word_entry, REMEMBERED), _Remembered(self._entry, REMEMBERED)
        #: No piece spans two runs, so a word's runs can be encoded one by one.
        self.cut = all(len(_RUNS.findall(p)) == 1 for p in self.piece)
        if any(" " in p.lstrip(" ") for p in self.piece):
            raise ValueError("pieces with a space after a letter are not supported")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.piece.items():
            if self._merge(piece) == [i]:  # others can never be the result of merges
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()

    def forget(self) -> None:
        """Free the remembered words; they are encoded anew when they come again."""
        for memory in (self.fits, self.words, self.runs):
            memory.older = {}
            memory.clear()

    def _merge(self, piece: str) -> list[int]:
        """Encode a short string by merging pairs, and note each token's last two halves."""
        parts = list(piece)
        while len(parts) > 1:
            turns = [self.turn.get(self.piece.get(a + b), float("inf")) for a, b in zip(parts, parts[1:])]
            k = min(range(len(turns)), key=turns.__getitem__)
            if turns[k] == float("inf"):
                break
            whole = parts[k] + parts[k + 1]
            self.halves.setdefault(whole, (parts[k], parts[k + 1]))
            parts[k:k + 2] = [whole]
        return [self.piece.get(p, -1) for p in parts]

    def _compatible(self, a: int, b: int) -> bool:
        """Whether tokens a and b stay whole when they stand side by side.

        While both grow from their characters, the parts that touch change one at a time.
        Going back from the finished tokens, each pair that once touched must not have
        had an earlier turn to merge than the merge that ended it.
        """
        left, right = self.surface[a], self.surface[b]
        ends = float("inf")  # the turn at which this pair stopped touching
        from_left = False  # whether the left part was the one that merged on
        while True:
            joined = self.turn.get(self.piece.get(left + right), float("inf"))
            # of equal turns the leftmost pair merges first
            if joined < ends or joined == ends != float("inf") and not from_left:
                return False
            made_left = self.turn[self.piece[left]] if len(left) > 1 else -float("inf")
            made_right = self.turn[self.piece[right]] if len(right) > 1 else -float("inf")
            if len(left) == 1 == len(right):
                return True
            # of equal turns the right one was made last
            if made_left > made_right:
                left, ends, from_left = self.halves[left][1], made_left, True
            else:
                right, ends, from_left = self.halves[right][0], made_right, False

    def _known(self, text: str) -> list[int]:
        """Ids of a text whose characters are all pieces."""
        last, fits = [0] * (len(text) + 1), self.fits  # 0 is no token of the automaton
        for end, (size, token) in self.automaton.iter(text):
            if not last[end + 1] and (size > end or fits[last[end + 1 - size] << 32 | token]):
                last[end + 1] = token
        out, at, surface = [], len(text), self.surface
        while at:
            token = last[at]
            out.append(token)
            at -= len(surface[token])
        return out[::-1]

    def _word(self, word: str) -> list[int]:
        """Ids of a word; characters outside the vocabulary become their UTF-8 bytes."""
        if self.piece.keys() >= set(word):
            return self._known(word)
        out, begin = [], 0
        for k, c in enumerate(word):
            if c not in self.piece:
                out += self._known(word[begin:k]) if k > begin else []
                out += [self.byte_ids.get(b, self.unknown) for b in c.encode("utf-8")]
                begin = k + 1
        return out + (self._known(word[begin:]) if begin < len(word) else [])

    def _entry(self, run: str) -> tuple[str, str]:
        ids = self._word(run)
        return ",".join(map(str, ids)), self._text(ids)

    def _word_entry(self, word: str) -> tuple[str, str]:
        runs = _RUNS.findall(" " + word) if self.cut else [" " + word]
        if len(runs) == 1:
            return self._entry(runs[0])
        ids, texts = zip(*map(self.runs.__getitem__, runs))
        return ",".join(ids), "".join(texts)

    def _text(self, ids: list[int]) -> str:
        try:
            return "".join([self.surface[i] for i in ids])
        except KeyError:  # bytes, or ids that stand for no text
            pass
        return b"".join(bytes([self.bytes[i]]) if i in self.bytes else self.surface.get(i, "").encode()
                        for i in ids).decode("utf-8", "replace")

    @staticmethod
    def split(text: str) -> list[str]:
        """The text's words without their first blank; more blanks stay with the word."""
        parts = text.replace(SPACE, " ").split(" ")
        if "" not in parts:
            return parts
        words, blanks = [], 0
        for part in parts[:-1]:
            if part:
                words.append(" " * blanks + part)
                blanks = 0
            else:
                blanks += 1
        return words + [" " * blanks + parts[-1]]

    def encode(self, text: str) -> list[int]:
        return [int(i) for i in self.encode_joined(text)[0].split(",")] if text else []

    def decode(self, ids: list[int]) -> str:
        """The text of any ids; the blank that encoding puts first is taken off."""
        return self._text(ids).removeprefix(" ")

    def encode_joined(self, text: str) -> tuple[str, str]:
        """(ids joined by commas, the text they decode to)."""
        if not text:
            return "", ""
        ids, texts = zip(*map(self.words.__getitem__, self.split(text)))
        return ",".join(ids), "".join(texts).removeprefix(" ")


_codecs: dict[int, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    """One codec per worker process and model, kept from task to task."""
    key = hash(model)
    if key not in _codecs:
        _codecs[key] = PieceCodec(model=model)
    return _codecs[key]


_timers: dict[int, threading.Timer] = {}


@contextmanager
def borrowed_codec(model: bytes):
    """The worker's codec for one task.

    Workers outlive a job and serve the next ones, so the words go when no further task
    follows soon; else they would take memory from jobs that have no use for them.
    """
    codec = _codec(model)
    if id(codec) in _timers:
        _timers.pop(id(codec)).cancel()
    try:
        yield codec
    finally:
        timer = _timers[id(codec)] = threading.Timer(IDLE_SECONDS, codec.forget)
        timer.daemon = True
        timer.start()


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                  keep_text: bool = False) -> DataFrame:
    """Encode every text and decode it again: doc_id, n_tokens, ids_sha256, decoded_sha256.

    ids_sha256 digests the decimal ids joined by commas.  With `keep_text` the ids and
    the decoded text follow as columns ids and decoded.  Null and empty texts have no
    ids; null ids and repeated rows pass through.  The model is read once, where the job
    starts, and travels with the tasks (about half a megabyte).
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def encoded(codec, batches):
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            counts, ids, texts, shas, whole = [], [], [], [], []
            for text in batch.column(1):
                joined, decoded = codec.encode_joined(text.as_py() or "")
                counts.append(joined.count(",") + 1 if joined else 0)
                ids.append(hashlib.sha256(joined.encode()).hexdigest())
                shas.append(hashlib.sha256(decoded.encode("utf-8", "surrogatepass")).hexdigest())
                if keep_text:
                    whole.append(np.fromstring(joined, np.int32, sep=","))
                    texts.append(decoded)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                       pa.array(shas, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_text:
                columns += [pa.array(whole, pa.list_(pa.int32())), pa.array(texts, pa.string())]
                names += ["ids", "decoded"]
            yield pa.RecordBatch.from_arrays(columns, names)

    def run(batches):
        with borrowed_codec(model) as codec:
            yield from encoded(codec, batches)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    more = ", ids array<int>, decoded string" if keep_text else ""
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string{more}")


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
