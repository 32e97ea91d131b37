"""Spelling variants: words that differ in one letter, grouped under the common form.

Two words with one edit between them share a pair of neighbouring letters that the edit
left alone.  Each word is found under only two such pairs, its pivots: rare ones that do
not overlap, so one edit cannot touch both.  Every other word looks under the few rarest
pairs that it has itself.  Of two near words, the one whose looked-up pairs reach further
into the common ones meets the other under a pivot, so none is missed.

A pair of letters alone would bring millions of words together.  An edit lies on one side
of a pivot, so the word is found by all its letters up to the first pivot, or all from the
second one on, and by its letters at the far end.  If the edit is at that end, all other
letters stay, and those are a key as well.
"""

from __future__ import annotations

import functools
import itertools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Latin letters with those from U+00C0 to U+00FF.
LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A word with this many rarest pairs of letters has two that do not overlap.
LOOKED_UP = 3
#: Letters at either end that are part of a pivot's key.
END = 3


def word_counts(docs: DataFrame, text_col: str = "text", letters: int = 7, least: int = 2) -> DataFrame:
    """word and n: every run of at least `letters` letters, A-Z as a-z, that occurs `least` times.

    Runs are taken whole; null texts have none.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"([{LETTERS}]{{{letters},}})"), F.lit(1))
    return (docs.select(F.explode(runs).alias("run")).groupBy(F.translate("run", UPPER, LOWER).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= least))


def pivots(pairs: list[tuple[int, int]]) -> list[int]:
    """Places of two pairs of letters that do not overlap, with the least sum of weights.

    `pairs` holds (place, weight) by ascending place.  Going from left to right, the best
    single pair that ended before each place is known, and so is the best choice of two.
    """
    single, both = [], (float("inf"), [])
    for place, weight in pairs:
        before = next((best for best in reversed(single) if best[2] <= place - 2), None)
        if before:
            both = min(both, (before[0] + weight, [before[1], place]))
        best = (weight, place, place)
        single.append(min(best, (*single[-1][:2], place), key=lambda s: s[0]) if single else best)
    return both[1]


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of words with exactly one inserted, deleted or replaced letter: word, near, near_n.

    `words` has word and n, no word twice.  Both directions of a pair are returned.
    """
    pair = F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda k: F.substr("word", k, F.lit(2)))
    common = (words.where(F.char_length("word") > 1).select(F.explode(pair).alias("pair"))
              .groupBy("pair").count().toArrow())  # at most the square of the alphabet
    weight = dict(zip(common["pair"].to_pylist(), common["count"].to_pylist()))

    def ends(word: str, size: int, relation: str) -> list[str]:
        """Keys for an edit within the last or first letters: all others, in a word of `size` letters."""
        more = len(word) - size
        return [f"{relation}{word[:size - END]}|", f"{relation}|{word[END + more:]}"]

    def keys(word: str) -> tuple[list[str], list[str]]:
        """Keys under which a word is found, and those under which it looks for others."""
        size = len(word)
        shorter = [f"={word[:k]}{word[k + 1:]}" for k in range(size)] if size <= END + 1 else []
        if size <= END:  # too short for two pairs: found by what is left without a letter
            return [f"={word}", *shorter], [f"={word}", *shorter]
        pairs = sorted((weight[word[k:k + 2]], word[k:k + 2], k) for k in range(size - 1))
        last = pairs[LOOKED_UP - 1][:2]
        rare = sorted((k, w) for w, pair, k in pairs if (w, pair) <= last)  # with all places of the last one
        first, second = pivots(rare)
        found = [f"{word[:first + 2]}<{word[-END:]}", f"{word[:END]}>{word[second:]}"]
        looks = [key for k, _ in rare for key in (f"{word[:k + 2]}<{word[-END:]}", f"{word[:END]}>{word[k:]}")]
        return (found + ends(word, size, f"{size}") + ends(word, size, f"{size}+"),
                looks + ends(word, size, f"{size}") + ends(word, size - 1, f"{size - 1}+") + shorter)

    def index(batches, side: int):
        for batch in batches:
            found = [keys(word)[side] for word in batch.column(0).to_pylist()]
            row = pa.array([k for k, own in enumerate(found) for _ in own], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(itertools.chain.from_iterable(found), pa.string()),
                                              *batch.take(row).columns], ["key", "word", "n"])

    found, looks = (words.select("word", "n").mapInArrow(functools.partial(index, side=side),
                                                         "key string, word string, n long")
                    .select(F.xxhash64("key").alias("key"), "word", "n") for side in (0, 1))
    met = (found.join(looks.select("key", F.col("word").alias("near"), F.col("n").alias("near_n")), "key")
           .where(F.levenshtein("word", "near", 1) == 1))
    both = F.array(F.struct("word", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return (met.select(F.explode(both).alias("pair")).select("pair.*")
            .repartition("word").dropDuplicates(["word", "near"]))  # a word has few near ones, however common it is


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The common form of every word: word, form, root, n, n_near, form_n.

    `words` has word and n, no word twice.  A word's form is its most frequent near word
    (of equal ones the first in code-point order) if that occurs at least `times` as often,
    else null; form_n is its count.  root is where following forms ends, the word itself if
    it has no form.  n_near counts near words.  An empty table gives an empty result.
    """
    words = words.checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    formed = -F.col("best.less") >= times * F.col("n")
    table = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("best.near")).alias("form"), F.when(formed, -F.col("best.less")).alias("form_n")).checkpoint()
    # every round follows twice as many forms; counts grow tenfold by each, so rounds are few
    steps = table.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            break
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return table.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), F.col("n"), "n_near", "form_n")
