"""Spelling variants against a comparison of all words."""

import itertools
import random

from stratus.llm.spelling import near_words, pivots, spelling_variants, word_counts


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _expected(words: dict[str, int], times: int = 10) -> set:
    near = {w: [v for v in words if _near(w, v)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v)) if vs else None for w, vs in near.items()}
    form = {w: v if v and words[v] >= times * words[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def _invented(letters: str, sizes: tuple[int, int], count: int, seed: int) -> dict[str, int]:
    """Made-up words and misspellings of them, with very different counts."""
    rng = random.Random(seed)
    words = {}
    while len(words) < count:
        word = "".join(rng.choices(letters, k=rng.randint(*sizes)))
        for _ in range(rng.randint(1, 6)):
            words[word] = int(10 ** rng.uniform(0, 5))
            k = rng.randrange(len(word) + 1)
            word = word[:k] + rng.choice([rng.choice(letters), ""]) + word[k + rng.randint(0, 1):] or "a"
    return words


def test_variants_equal_a_comparison_of_all_words(spark):
    for letters, sizes, seed in (("ab", (1, 9), 1), ("abcdé", (3, 8), 2), ("abcdefghijklmnopqrstuvwxyzßü", (7, 14), 3)):
        words = _invented(letters, sizes, 400, seed)
        rows = spark.createDataFrame(list(words.items()), "word string, n long")
        assert set(map(tuple, spelling_variants(rows).collect())) == _expected(words)


def test_near_words_lists_both_directions_once(spark):
    rows = spark.createDataFrame([("aaaaaaa", 5), ("aaaaaaaa", 9), ("aaabaaa", 2)], "word string, n long")
    assert sorted(map(tuple, near_words(rows).collect())) == [
        ("aaaaaaa", "aaaaaaaa", 9), ("aaaaaaa", "aaabaaa", 2), ("aaaaaaaa", "aaaaaaa", 5), ("aaabaaa", "aaaaaaa", 5)]


def test_pivots_do_not_overlap_and_weigh_least():
    rng = random.Random(4)
    for _ in range(500):
        pairs = [(place, rng.randint(1, 20)) for place in sorted(rng.sample(range(12), rng.randint(3, 9)))]
        weights = dict(pairs)
        least = min(weights[a] + weights[b] for a, b in itertools.combinations(weights, 2) if b - a > 1)
        a, b = pivots(pairs)
        assert b - a > 1 and weights[a] + weights[b] == least


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([("Straßen STRAßEN straßen2 Über-Übergang übergang",), (None,), ("",),
                                  ("x" * 100_000 + " kurz kurz Übergang",)], "text string")
    assert {tuple(r) for r in word_counts(docs).collect()} == {("straßen", 3), ("Übergang", 2)}


def test_tables_without_words(spark):
    assert spelling_variants(word_counts(spark.createDataFrame([], "text string, n long, word long"))).collect() == []
