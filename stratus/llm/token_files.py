"""Token ids of a corpus in word-aligned files (Simple-8b), and back.

Ids are packed into 64-bit words: four bits select how many values the word holds and
how wide each is, so small ids take less room and a word never spans two values.  Ids
too wide for a word go to a list of escapes.  Words come in blocks with their own
offsets, and each block decodes with a few array operations.

A file holds its blocks, then an index (two Arrow streams: blocks and documents), then
the index's length and a mark.
"""

from __future__ import annotations

import io
import itertools
import json
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm.storage import locate, new_file
from stratus.session import run_dir

#: Values per word and bits per value, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 15
BLOCK_IDS = 1 << 16
#: Characters that are encoded at once.
PORTION = 8_000_000
#: New words that the tokenizer takes as one text.
JOINED = 1_000
MARK = b"S8BTOKEN"
_BLANK_FIRST = re.compile(r" (?=\S)")
#: Letters, then what follows them: the tokenizer never joins the two.
_WORD_AND_REST = re.compile("([A-Za-zÀ-ÖØ-öø-ɏ]+)([\\x00-@\\[-`{-\\x7f].*)", re.S)
_BLANKS_MEET = re.compile(r" (?:\s|$)")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, escapes) of a block of unsigned 64-bit ids."""
    n = len(ids)
    choice = np.full(n, ESCAPE)
    for selector in range(len(COUNTS) - 1, -1, -1):  # later, larger counts win
        count, width = int(COUNTS[selector]), np.uint64(WIDTHS[selector])
        if count > n:
            continue
        wide = np.concatenate(([0], np.cumsum(ids >> width != 0)))
        fits = wide[count:] == wide[:n - count + 1]
        if not fits.any():
            break
        choice[:n - count + 1][fits] = selector
    steps = np.append(COUNTS, [0, 1])[choice].tolist()
    at, starts = 0, []
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = choice[starts] if n else starts
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen):
        own = np.flatnonzero(chosen == selector)
        if selector == ESCAPE:
            words[own] |= np.arange(len(own), dtype=np.uint64)
            continue
        for k in range(COUNTS[selector]):
            words[own] |= ids[starts[own] + k] << np.uint64(k * WIDTHS[selector])
    return words, ids[starts[chosen == ESCAPE]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of a block."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = np.append(COUNTS, [0, 1])[chosen]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(chosen):
        own = chosen == selector
        if selector == ESCAPE:
            ids[starts[own]] = escapes[(words[own] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            ids[starts[own] + k] = words[own] >> np.uint64(k * WIDTHS[selector]) & mask
    return ids


class WordTokenizer:
    """Byte-level BPE ids of whole texts, each distinct word encoded once by the library.

    The tokenizer splits a text before the last blank of every gap and encodes the parts
    on their own, so the ids of a text are those of its words in a row.  Texts that hold
    an added token, such as an end mark, are encoded whole: such a token may cut a word.

    The ids of all remembered words lie in one array; `words` and `rests` say where.
    """

    def __init__(self, definition: str, remembered: int = 800_000):
        self.library = Tokenizer.from_str(definition)
        added = [re.escape(token["content"]) for token in json.loads(definition).get("added_tokens") or ()]
        self.added = re.compile("|".join(added) or r"(?!)")
        self.remembered = remembered
        vocabulary = self.library.get_vocab()
        self.blank_first = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.blank_first[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        self.words, self.rests = {}, {}
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row and their number in each, from the library."""
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(itertools.chain.from_iterable(e.ids for e in found), np.uint32, int(counts.sum())), counts

    def _encode_after_blanks(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As `_encode` for words that each follow a blank.

        The library takes many words at once as one text, where a token that begins with a
        blank begins a word.  Words with blanks of their own could not be told apart.
        """
        joined = [" " + " ".join(words[k:k + JOINED]) for k in range(0, len(words), JOINED)]
        ids, _ = self._encode(joined)
        starts = np.flatnonzero(self.blank_first[ids])
        if len(starts) != len(words):  # a vocabulary that writes blanks in another way
            return self._encode([" " + word for word in words])
        return ids, np.diff(np.append(starts, len(ids)))

    def _store(self, ids: np.ndarray, counts: np.ndarray) -> range:
        """Remember ids; returns the places under which `_take` finds them."""
        first = len(self.bounds) - 1
        self.ids = np.concatenate((self.ids, ids))
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(counts)))
        return range(first, first + len(counts))

    def _take(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self.bounds[places]
        counts = self.bounds[places + 1] - starts
        shift = np.repeat(starts - np.cumsum(counts) + counts, counts)
        return self.ids[shift + np.arange(len(shift))], counts

    def _learn(self, words: list[str]) -> None:
        """Remember new words, each after a blank."""
        new, cut = [], []
        for word in words:
            parts = None if word.isalpha() else _WORD_AND_REST.fullmatch(word)
            if parts:
                cut.append((word, *parts.groups()))
            else:
                new.append(word)
        new += {head for _, head, _ in cut if head not in self.words}.difference(new)
        alone = [word for word in new if " " in word or not word or word[0].isspace()]
        self.words.update(zip(alone, self._store(*self._encode([" " + word for word in alone]))))
        new = [word for word in new if word not in self.words]
        self.words.update(zip(new, self._store(*self._encode_after_blanks(new))))
        rests = list({rest for _, _, rest in cut if rest not in self.rests})
        self.rests.update(zip(rests, self._store(*self._encode(rests))))
        if cut:
            places = np.array([(self.words[head], self.rests[rest]) for _, head, rest in cut])
            ids, counts = self._take(places.ravel())
            self.words.update(zip([c[0] for c in cut], self._store(ids, counts.reshape(-1, 2).sum(1))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        whole = {k for k, text in enumerate(texts) if self.added.search(text)}
        if not whole:
            return self._encode_words(texts)
        ids, counts = self._encode([texts[k] for k in sorted(whole)])
        marked = iter(np.split(ids, np.cumsum(counts)[:-1]))
        others = [text for k, text in enumerate(texts) if k not in whole]
        plain = iter(self._encode_words(others) if others else ())
        return [next(marked if k in whole else plain) for k in range(len(texts))]

    def _encode_words(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of texts without added tokens."""
        if len(self.words) > self.remembered:
            self._forget()
        odd = np.array([bool(_BLANKS_MEET.search(t)) for t in texts], bool)
        order = np.argsort(odd, kind="stable")
        plain = pc.split_pattern(pa.array([texts[k] for k in order[:len(texts) - odd.sum()]], pa.large_string()), " ")
        parts = [_BLANK_FIRST.split(texts[k]) for k in order[len(plain):]]
        column = pa.concat_arrays([plain.flatten(), pa.array(itertools.chain.from_iterable(parts), pa.large_string())])
        ends = np.cumsum([*pc.list_value_length(plain).to_numpy(), *map(len, parts)], dtype=np.int64)
        begins = np.append(0, ends[:-1])[:len(ends)]
        column = column.dictionary_encode()
        distinct = column.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in distinct if word not in self.words])
        places = np.fromiter(map(self.words.__getitem__, distinct), np.int64, len(distinct))
        places = places[column.indices.to_numpy()]
        first = self._store(*self._encode([column.dictionary[column.indices[k].as_py()].as_py() for k in begins]))
        places[begins] = first  # no blank goes before the first word of a text
        ids, counts = self._take(places)
        found = np.split(ids, np.append(0, np.cumsum(counts))[ends])
        return [found[k] for k in np.argsort(order)]


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already use every core
    key = hash(definition)
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def _stream(table: pa.Table) -> bytes:
    out = io.BytesIO()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue()


class TokenFile:
    """Writes documents one after the other; memory holds one block and the index."""

    def __init__(self, sink):
        self.sink, self.at, self.held, self.waiting = sink, 0, 0, []
        self.blocks, self.docs, self.counts = [], [], []

    def add(self, doc, ids: np.ndarray) -> None:
        self.docs.append(doc)
        self.counts.append(len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK_IDS:
            self._flush(BLOCK_IDS)

    def _flush(self, least: int) -> None:
        ids = np.concatenate(self.waiting).astype(np.uint64)
        full = len(ids) // least * least if least > 1 else len(ids)
        for k in range(0, full, BLOCK_IDS):
            part = ids[k:min(k + BLOCK_IDS, full)]
            words, escapes = pack(part)
            self.blocks.append((self.at, len(words), len(escapes), len(part)))
            data = words.astype("<u8").tobytes() + escapes.astype("<u8").tobytes()
            self.sink.write(data)
            self.at += len(data)
        self.waiting, self.held = [ids[full:]], len(ids) - full

    def close(self, id_type: pa.DataType) -> tuple[int, int]:
        """Write the index; returns the numbers of documents and ids."""
        if self.held:
            self._flush(1)
        columns = list(zip(*self.blocks)) or [()] * 4
        index = [_stream(pa.table([pa.array(c, pa.int64()) for c in columns], ["at", "words", "escapes", "ids"])),
                 _stream(pa.table([pa.array(self.docs, id_type), pa.array(self.counts, pa.int64())], ["doc", "ids"]))]
        self.sink.write(b"".join(index))
        self.sink.write(np.array([len(i) for i in index], "<u8").tobytes() + MARK)
        self.sink.close()
        return len(self.docs), sum(self.counts)


def read_token_file(uri: str):
    """(document, ids) of a file in its order, one block in memory at a time."""
    system, path = locate(uri)
    with system.open_input_file(path) as file:
        size = file.size()
        tail = file.read_at(24, size - 24)
        if tail[16:] != MARK:
            raise ValueError(f"not a token file: {uri}")
        first, second = map(int, np.frombuffer(tail[:16], "<u8"))
        index = file.read_at(first + second, size - 24 - first - second)
        blocks = pa.ipc.open_stream(index[:first]).read_all().to_pylist()
        docs = pa.ipc.open_stream(index[first:]).read_all()
        ready, have, k = [], 0, 0
        for doc, count in zip(docs.column(0), docs.column(1).to_pylist()):
            while have < count:
                b = blocks[k]
                data = np.frombuffer(file.read_at(8 * (b["words"] + b["escapes"]), b["at"]), "<u8")
                ready.append(unpack(data[:b["words"]], data[b["words"]:]))
                have, k = have + b["ids"], k + 1
            ids = np.concatenate(ready) if len(ready) != 1 else ready[0]
            yield doc.as_py(), ids[:count]
            ready, have = [ids[count:]], have - count


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write the ids in ascending id order, `end_id` after each text.

    Returns one row per file: uri, first_doc, docs, ids, and start, the number of ids in
    the files before it.  Null texts are empty; null ids come first.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    end = np.uint32(end_id)
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()

    def write(batches):
        codec, out = _tokenizer(definition), None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                uri, system, path = new_file(folder, ".s8b")
                out, first, id_type = TokenFile(system.open_output_stream(path)), batch.column(0)[:1], batch.column(0).type
            texts = [t or "" for t in batch.column(1).to_pylist()]
            portion = np.cumsum([len(t) for t in texts]) // PORTION
            cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(texts)]
            encoded = (ids for i, j in zip(cuts, cuts[1:]) for ids in codec.encode(texts[i:j]))
            for doc, ids in zip(batch.column(0).to_pylist(), encoded):
                out.add(doc, np.append(ids, end))
        if out is not None:
            count, total = out.close(id_type)
            yield pa.RecordBatch.from_arrays([pa.array([uri]), first, pa.array([count]), pa.array([total])],
                                             ["uri", "first_doc", "docs", "ids"])

    files = (rows.repartitionByRange("doc").sortWithinPartitions("doc")
             .mapInArrow(write, f"uri string, first_doc {kind}, docs long, ids long").checkpoint())
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in `files`, read back.

    start counts the ids of all documents before; the checksum is over the ids as
    little-endian unsigned 32-bit integers.
    """
    kind = files.schema["first_doc"].dataType.simpleString()

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                start, rows = row["start"], []
                for doc, ids in read_token_file(row["uri"]):
                    rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                docs, *numbers = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, batch.schema.field("first_doc").type), *(pa.array(n, pa.int64()) for n in numbers)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (files.repartition(tasks, "uri")
            .mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long"))


def token_round_trip(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write the token files of `docs` to the shared folder and read them back."""
    folder = run_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer_file, end_id, folder))
