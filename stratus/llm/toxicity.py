"""Toxicity scores for texts that may hide their words: decode first, then judge.

Deobfuscation treats a suspicious token as the noisy copy of a word.  Each character
stands for one or more letters (3 for e, $ for s, a long run of a letter for one or two
of them, single letters set apart by blanks for one word), which gives a lattice; the
Viterbi path through it under a character language model of the corpus is the word.
Tokens whose lattice has a single path are that path and need no search.

The judge learns which words and word beginnings occur in toxic texts.  A text's
evidence is the sum over its distinct restored words, and a logistic curve fitted on
labelled texts that the words were not learned from turns it into a probability.
"""

from __future__ import annotations

import itertools
import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.vectors import text_buffer

#: What letters a character may stand for.
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l"}
#: Log probability of writing a letter as another sign, and of repeating it.
SWAPPED, REPEATED = -2.0, -1.0
SYMBOLS = 64
#: Restored words, and counted words, that a worker holds.
REMEMBERED = 100_000
_SPACED = re.compile(r"(?<!\S)\S(?:[ .\-_*]\S){3,}(?!\S)")
_EDGES = " \t\n\r\x0b\x0c.,;:!?\"'()[]{}<>*#%&~`^=/\\-_…«»“”‘’"
_RUN = re.compile(r"(.)\1\1+")

# a-z are 1 to 26, bytes of other letters 27 to 58, everything else 0
_CODES = np.zeros(256, np.int64)
_CODES[range(97, 123)] = _CODES[range(65, 91)] = np.arange(1, 27)
_CODES[128:] = 27 + np.arange(128) % 32


def _count_grams(batches):
    """Counts of three neighbouring symbols, folded per task."""
    total = np.zeros(SYMBOLS ** 3, np.int64)
    for batch in batches:
        data, _ = text_buffer(batch.column(0))
        for at in range(0, len(data), 1 << 20):
            code = _CODES[data[at:at + (1 << 20) + 2]]
            total += np.bincount((code[:-2] * SYMBOLS + code[1:-1]) * SYMBOLS + code[2:], minlength=SYMBOLS ** 3)
    gram = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(gram, pa.int32()), pa.array(total[gram])], ["gram", "n"])


def character_model(texts: DataFrame) -> np.ndarray:
    """log P(third | first two symbols) over a one-column table of texts.

    The table has 64 ** 3 cells at most, whatever the size of the corpus.
    """
    rows = texts.mapInArrow(_count_grams, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    counts = np.full(SYMBOLS ** 3, 0.01)
    counts[[r.gram for r in rows]] += [r.n for r in rows]
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(2, keepdims=True)).astype(np.float32)


def restore(token: str, model: np.ndarray) -> str:
    """The likeliest word behind a lower-case token."""
    lattice = []
    for sign, run in itertools.groupby(token):
        run = len(list(run))
        letters = [(c, SWAPPED) for c in LOOKS_LIKE.get(sign, "")]
        if sign.isalpha():
            letters.append((sign, 0.0))
        if not letters:
            continue  # a mark between letters
        lattice.append([(c * k, cost + (REPEATED if k != run else 0)) for c, cost in letters
                        for k in ({1, 2} if run > 2 else {run})])
    paths = {(0, 0): (0.0, "")}
    for choices in [*lattice, [("", 0.0)]]:
        after = {}
        for (a, b), (score, word) in paths.items():
            for text, cost in choices:
                x, y, total = a, b, score + cost
                for code in _CODES[list(text.encode())].tolist() if text else [0]:
                    total += float(model[x, y, code])
                    x, y = y, code
                if (x, y) not in after or total > after[x, y][0]:
                    after[x, y] = (total, word + text)
        paths = after
    return max(paths.values())[1]


@dataclass
class ToxicityModel:
    """A character model, weights of words and word beginnings, and the final curve."""

    characters: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    offset: float = -4.0
    known: dict[str, str] = field(default_factory=dict)

    def word(self, token: str) -> str:
        """A token of lower-case text without its disguise."""
        found = self.known.get(token)
        if found is None:
            bare = token.strip(_EDGES)
            if any(map(str.isalpha, bare)) and (not bare.isalpha() or _RUN.search(bare)):
                found = restore(bare, self.characters)
            else:
                found = bare
            if len(self.known) > REMEMBERED:
                self.known.clear()
            if len(token) <= 64:
                self.known[token] = found
        return found

    def words(self, text: str) -> set[str]:
        """The distinct restored words of a text."""
        text = text.lower()
        tokens = set(text.split())
        found = set(map(self.word, tokens))
        if _SPACED.search(text):
            for spaced in _SPACED.findall(text):
                found.add(restore(re.sub(r"[ .\-_*]", "", spaced), self.characters))
        return found

    def evidence(self, text: str) -> float:
        weights, total = self.weights, 0.0
        for word in self.words(text):
            total += max(weights.get(word, 0.0), *(weights.get(word[:k] + "-", 0.0) for k in BEGINNINGS))
        return total

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * math.log1p(self.evidence(text)) + self.offset))))


#: Lengths of the word beginnings that are learned.
BEGINNINGS = (4, 5, 6)


def _features(words: set[str]) -> set[str]:
    return words | {w[:k] + "-" for w in words for k in BEGINNINGS if len(w) >= k}


def _count_features(model: ToxicityModel):
    def run(batches):
        counts: dict[str, list[int]] = {}
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for feature in _features(model.words(text or "")):
                    counts.setdefault(feature, [0, 0])[toxic] += 1
            if len(counts) > REMEMBERED:
                yield table(counts)
                counts = {}
        yield table(counts)

    def table(counts):
        clean, toxic = zip(*counts.values()) if counts else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(clean, pa.int64()),
                                           pa.array(toxic, pa.int64())], ["feature", "clean", "toxic"])
    return run


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000, features: int = 20_000) -> ToxicityModel:
    """Learn from rows of `labels` (doc_id, toxic) and all texts of `docs`.

    The character model counts the whole corpus.  The judge learns from `sample` labelled
    documents at most, those whose ids hash lowest, and keeps `features` weights at most.
    Two thirds of the documents give the weights, the rest the curve.  Without a toxic
    and a clean example every text gets the same low score.
    """
    spark = docs.sparkSession
    model = ToxicityModel(character_model(docs.select("text")))
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect())
    picked = spark.createDataFrame(chosen, "doc_id long, toxic int") if chosen else None
    if picked is None or len({r.toxic for r in chosen}) < 2:
        return model
    # `sample` rows at most; copies of one text would make its words look telling, so the least id speaks for all
    known = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy("text")
             .agg(F.min(F.struct("doc_id", "toxic")).alias("least")).select("text", "least.*").checkpoint())
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3))
    counts = (known.where(part < 2).select("text", "toxic")
              .mapInArrow(_count_features(model), "feature string, clean long, toxic long")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    toxic = sum(r.toxic for r in chosen) * 2 / 3 + 1
    clean = len(chosen) * 2 / 3 - toxic + 2
    odds = F.log((F.col("toxic") + 0.1) / toxic) - F.log((F.col("clean") + 0.1) / clean)
    doubt = F.sqrt(1 / (F.col("toxic") + 0.1) + 1 / (F.col("clean") + 1))
    strong = (counts.where("toxic >= 3").select("feature", (odds - 1.5 * doubt).alias("weight"))
              .where("weight > 4").orderBy(F.desc("weight"), "feature").limit(features).collect())
    model.weights = {r.feature: r.weight for r in strong}
    model.known.clear()

    def weigh(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([model.evidence(t or "") for t in batch.column(0).to_pylist()], pa.float64()),
                 batch.column(1)], ["evidence", "toxic"])

    rows = known.where(part == 2).select("text", "toxic").mapInArrow(weigh, "evidence double, toxic int").collect()
    if rows:
        model.slope, model.offset = _fit(np.log1p([r.evidence for r in rows]), np.array([r.toxic for r in rows]))
    return model


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, held back a little so that they stay finite."""
    w = np.zeros(2)
    a = np.stack([x, np.ones(len(x))], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        gradient = a.T @ (p - y) + 0.05 * w
        w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.05 * np.eye(2), gradient)
    return float(max(w[0], 0.1)), float(w[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` (doc_id, text) as doc_id and score, 0 to 1; null and empty texts score low."""
    def run(batches):
        for batch in batches:
            scores = [model.score(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from training, decided by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted for every document, learned from the others.

    Every row is scored, repeated ids and null ids too; null and empty texts score low.  Of
    labelled documents with the same text the least id counts, of repeated labels the higher.
    """
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return (score_toxicity(docs, model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of `docs` that score below the threshold, all columns kept.

    Each text is scored where it lies, so the table is not shuffled.
    """
    model = train(docs, labels)

    def run(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array([model.score(t.as_py() or "") < threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
