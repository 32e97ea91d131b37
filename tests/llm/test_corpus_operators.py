"""The corpus operators against brute force, the tokenizer libraries and exact round trips."""

import base64
import hashlib
import io
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm import decontaminate, toxicity, warc_archive
from stratus.llm.decontaminate import benchmark_leaks, without_leaks
from stratus.llm.exact_dedup import exact_duplicates, without_copies
from stratus.llm.jaccard_join import close_links, near_duplicates, one_per_group, parity_sketch, range_keys
from stratus.llm.line_dedup import alike, edits, plain_lines, repeated_lines
from stratus.llm.lm_scoring import cross_entropy_difference
from stratus.llm.piece_encoding import PieceCodec, default_model, encode_pieces
from stratus.llm.shard_tree import assign_shards, even_tree
from stratus.llm.token_files import pack, token_round_trip, unpack
from stratus.operators.graph import components

SCHEMA = "doc_id long, text string, row long, id string, name string"
BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _prose(rng, n):
    return " ".join(rng.choice(["river", "stone", "lamp", "over", "blue", "walks", "seven", "the"]) + str(rng.randrange(40))
                    for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, blanks, nulls, one long text, clashing columns."""
    rng = random.Random(5)
    base = _prose(rng, 200)
    texts = [base, base.replace(" ", " \t\n"), base + " end", base.replace("river", "River", 1), None, "", " ", "one",
             "two words", _prose(rng, 30_000), "a" * 9000, "a" * 9000, "a" * 8999 + "b", "é😀 x ▁ y", *[base] * 5]
    return spark.createDataFrame([(k, t, 7, "x", None) for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, none):
    groups = {}
    for row in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", row.text or ""), []).append(row.doc_id)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    for size in (16, 4096):
        assert {tuple(r) for r in exact_duplicates(docs, block_bytes=size).collect()} == want
    assert without_copies(docs).count() == len(groups)
    assert without_copies(docs).columns == docs.columns
    assert exact_duplicates(none).count() == 0


def _sets(docs, size):
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        yield row.doc_id, {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_always_meet(percent):
    """Random sets just above the threshold, of all sizes, share a key and pass the sketches."""
    rng = np.random.default_rng(3)
    for _ in range(3000):
        n = int(np.exp(rng.uniform(1.5, 7)))
        both = -(-percent * n // 100)
        own = rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2)
        cut = int(rng.integers(0, n - both + 1))  # of n in the union, `both` are in both
        a, b = np.sort(own[:both + cut]), np.sort(np.concatenate((own[:both], own[both + cut:])))
        if len(a) == len(b) == both:
            continue
        assert np.isin(range_keys(a, percent), range_keys(b, percent)).any()
        assert close_links(np.array([len(a), len(b)]), [parity_sketch(a), parity_sketch(b)], percent) == [(0, 1)]


def test_shared_passages_do_not_link(spark):
    """Made-up texts that share passages, some of them above and some below the threshold."""
    rng = random.Random(8)
    passages = [_prose(rng, 60) for _ in range(6)]
    texts = [" ".join([_prose(rng, 20 * (k % 5)), *rng.sample(passages, 3)]) for k in range(150)]
    texts += [t.replace("lamp", "Lamps", k % 7) for k, t in enumerate(texts[:60])]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.lower().split() for t in texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == dict(enumerate(group))


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 50)])
def test_near_duplicates(docs, none, size, percent):
    sets, root = dict(_sets(docs, size)), {}
    for a in sets:
        root[a] = a
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size, percent).collect()}
    assert got == {k: (len(sets[k]), root[k]) for k in sets}
    assert near_duplicates(none, size, percent).count() == 0


def test_one_per_group_keeps_columns(docs):
    assert one_per_group(docs).columns == docs.columns


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(90, 80), (None, 3)], "a long, b long")
    assert {r.id: r.component for r in components(edges).collect()} == {**dict.fromkeys(range(61), 0), 80: 80, 90: 80}


def test_benchmark_leaks(spark, docs, none):
    rng = random.Random(8)
    items = [(1, _prose(rng, 30)), (2, _prose(rng, 14)), (3, "too short"), (4, None)]
    leaks = [(100, "before " + items[0][1].upper() + ", after"), (101, items[1][1].replace(" ", "\n")),
             (102, " ".join(items[0][1].split()[:12]))]
    held = docs.select("doc_id", "text").union(spark.createDataFrame(leaks, "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(held, benchmark).collect()} == {(100, 1), (101, 2)}
    assert without_leaks(held, benchmark).count() == held.count() - 2
    assert benchmark_leaks(none, benchmark).count() == 0
    assert benchmark_leaks(held, benchmark.where("false")).count() == 0


def test_leaks_of_items_without_their_last_words(spark):
    rng = random.Random(9)
    item = _prose(rng, 40)
    texts = [" ".join(item.split()[:38]), " ".join(item.split()[2:]), " ".join(item.split()[:25])]
    held = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, _prose(rng, 60))], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.n_words, round(r.similarity, 4))
             for r in benchmark_leaks(held, benchmark).collect()}
    assert found == {(k, 1, 0, 38, round(34 / 36, 4)) for k in (0, 1)}


def test_leaks_of_a_passage_that_items_share(spark, monkeypatch):
    """One changed word hides no item, however many questions share its passage and however they are dealt."""
    rng = random.Random(10)
    passage = _prose(rng, 60).split()
    items = [(k, " ".join(passage + _prose(rng, 3).split())) for k in range(10)]
    texts = [" ".join([*_prose(rng, 30).split(), *item.split()[:30], "changed", *item.split()[31:]]) for _, item in items]
    held = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = []
    for size in (1000, 4):
        monkeypatch.setattr(decontaminate, "ITEMS", size)
        found.append({tuple(r) for r in benchmark_leaks(held, benchmark).collect()})
    assert found[0] == found[1] and {(k, k) for k in range(10)} <= {row[:2] for row in found[0]}


def test_piece_codec_equals_the_library():
    library, codec = sentencepiece.SentencePieceProcessor(model_file=default_model()), PieceCodec(default_model())
    rng = random.Random(1)
    signs = "abcdefgh  ▁12.,\n\té😀eetta\x00oon   '_²"
    for _ in range(4000):
        text = "".join(rng.choice(signs) for _ in range(rng.randint(0, 30)))
        ids = library.encode(text)
        assert codec.encode(text) == ids
        assert codec.decode(ids) == codec.encode_joined(text)[1] == library.decode(ids)


def test_encode_pieces(docs, none):
    rows = encode_pieces(docs, default_model(), keep_text=True).collect()
    assert len(rows) == docs.count() and all(r.n_tokens == len(r.ids) for r in rows)
    assert encode_pieces(none, default_model()).count() == 0


def test_packed_words():
    rng = np.random.default_rng(3)
    for bits in range(1, 65):
        ids = rng.integers(0, 1 << 63, 500, np.uint64) * np.uint64(2) + np.uint64(1) >> np.uint64(64 - bits)
        assert (unpack(*pack(ids)) == ids).all()
    assert len(unpack(*pack(ids[:0]))) == 0


def test_token_files(docs, none):
    library, start, want = Tokenizer.from_file(BPE), 0, set()
    for row in docs.orderBy("doc_id").collect():
        ids = np.array(library.encode(row.text or "", add_special_tokens=False).ids + [2], "<u4")
        want.add((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert {tuple(r) for r in token_round_trip(docs, BPE).collect()} == want
    assert token_round_trip(none, BPE).count() == 0


def test_token_files_with_end_marks(spark):
    """Made-up texts that hold the tokenizer's end mark, alone, inside a word and among others."""
    texts = ["one <|endoftext|> two", "plain words", "<|endoftext|>", "a<|endoftext|>b  c", "<|endoftext", None]
    library, start, want = Tokenizer.from_file(BPE), 0, set()
    for k, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want.add((k, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in token_round_trip(table, BPE).collect()} == want


def test_shards_move_only_into_the_new_one(docs, none):
    rows = assign_shards(docs, even_tree(8), even_tree(9)).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(none, even_tree(8)).count() == 0


def test_archives(spark):
    html = ["<p>a</p>", None, "<p>a</p>", "", "é" * 5000, "<p>a</p>"]
    pages = spark.createDataFrame([(k, "http://a.example/\n", h) for k, h in enumerate(html)],
                                  "page_id long, url string, html string")
    digest = [base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for h in html]
    last = {d: k for k, d in enumerate(digest)}
    want = {(k, len((h or "").encode()), d, "response" if last[d] == k else "revisit", None if last[d] == k else last[d])
            for k, (h, d) in enumerate(zip(html, digest))}
    assert {tuple(r) for r in warc_archive.archive_round_trip(pages).collect()} == want
    assert warc_archive.archive_round_trip(pages.where("false")).count() == 0


@pytest.mark.parametrize("zip64", [False, True])
def test_package_members(zip64):
    out = io.BytesIO()
    records = [(str(k), warc_archive.record(k, "http://a.example", b"x" * k)) for k in range(50)]
    warc_archive.write_package(out, iter(records), zip64)
    file = pa.BufferReader(out.getvalue())
    assert list(warc_archive.read_package(file)) == records


def test_toxicity_restores_and_judges(spark):
    # made-up texts; the insults stand for toxic content
    rng = random.Random(4)
    rows = [(k, _prose(rng, 30) + (" idiot moron" if k % 4 == 0 else "") + " the river is a stone", int(k % 4 == 0))
            for k in range(400)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    assert [model.word(w) for w in ("1d10t", "i.d.i.o.t", "idiooooot", "m0r0n!", "1999")] == [
        "idiot", "idiot", "idiot", "moron", "1999"]
    toxic = ["you 1d10t and m0r0n", "an i d i o t and a m o r o n"]
    assert all(model.score(t) >= 0.3 for t in toxic)
    assert all(model.score(t) < 0.3 for t in ("", "the blue stone", "lamp 7"))
    scored = toxicity.score_toxicity(known.select("doc_id", "text"), model).where("score >= 0.3")
    assert {r.doc_id for r in scored.collect()} == {k for k, _, label in rows if label}
    assert toxicity.train(known, known.select("doc_id", "toxic").where("false")).score("idiot") < 0.3


def test_repeated_lines(spark, none):
    line = "seven lamps walk over the blue stone river and rest beside the old wooden gate tonight"
    other = "nothing of this sentence occurs in any other line of the small corpus at hand today"
    texts = [f"{line}\n{other}", f"{line.upper()}!\nshort", line.replace("lamps", "lamps,"), None, "short"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dropped = {(r.doc_id, r.line, r.keep_doc, r.keep_line) for r in repeated_lines(table).where("not kept").collect()}
    assert dropped == {(1, 0, 0, 0), (2, 0, 0, 0), (4, 0, 1, 1)}
    assert repeated_lines(none).count() == 0
    assert edits("kitten", "sitting") == 3 and edits("", "ab") == 2


def test_lines_with_a_changed_word_are_found(spark):
    """Made-up lines of 8 to 50 words, each with a copy in which one word differs."""
    rng = random.Random(12)
    names = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(3, 9))) for _ in range(3000)]
    lines, want = [], set()
    for k in range(860):
        line = rng.choices(names, k=8 + k % 43)
        copy, at = list(line), rng.randrange(len(line))
        copy[at] = rng.choice(names)
        lines += [" ".join(line), " ".join(copy)]
        if edits(*lines[-2:]) <= (1 - 0.9) * max(map(len, lines[-2:])) and lines[-1] != lines[-2]:
            want.add((2 * k + 1, 2 * k))
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {(r.doc_id, r.keep_doc) for r in repeated_lines(table).where("not kept").collect()}
    assert found <= want | {(k + 1, k) for k in range(0, len(lines), 2) if lines[k] == lines[k + 1]}
    assert len(want) > 600 and len(found & want) >= 0.99 * len(want)


def test_lines_of_other_numbers_stay(spark):
    rng = random.Random(13)
    rows = [" ".join(str(rng.randrange(1000, 9999)) for _ in range(12)) for _ in range(50)]
    rows += [f"{a} paid {b} for {c}" for a, b, c in (rng.choices(range(10**8, 10**9), k=3) for _ in range(20))]
    table = spark.createDataFrame([(1, "\n".join(rows))], "doc_id long, text string")
    assert repeated_lines(table).where("kept and copies = 1").count() == len(rows)


def test_short_lines_are_counted(spark):
    table = spark.createDataFrame([(1, "Les.\n\nLes."), (2, "Les.\n\nLe.")], "doc_id long, text string")
    got = {(r.doc_id, r.line): (r.keep_doc, r.keep_line, r.copies, r.kept) for r in repeated_lines(table).collect()}
    assert got == {(1, 0): (1, 0, 3, True), (1, 1): (1, 1, 1, True), (1, 2): (1, 0, 3, False),
                   (2, 0): (1, 0, 3, False), (2, 1): (2, 1, 1, True), (2, 2): (2, 2, 1, True)}


def test_cross_entropy_difference_prefers_the_target(spark, none):
    rng = random.Random(6)
    kinds = ["one", "two", "three"], ["red", "green", "blue"]
    rows = [(k, " ".join(rng.choice(kinds[k % 2]) for _ in range(40)), k % 4 == 1) for k in range(200)]
    got = cross_entropy_difference(spark.createDataFrame(rows, "doc_id long, text string, target boolean")).collect()
    like = [r.difference for r in got if r.doc_id % 4 == 3]  # held out, but of the target's kind
    unlike = [r.difference for r in got if r.doc_id % 2 == 0]
    assert max(like) < min(unlike) and len(got) == 200
    assert cross_entropy_difference(none.withColumn("target", F.lit(True))).count() == 0


def test_unknown_words_do_not_look_like_the_target(spark):
    """Made-up texts: a third is the target's, and some hold only words that occur nowhere else."""
    rng = random.Random(14)
    kinds = [[f"{kind}{k}" for k in range(30)] for kind in ("red", "lamp", "stone")]
    rows = [(k, " ".join("the " + w for w in rng.choices(kinds[k % 3], k=40)), k % 3 == 0 and k < 270) for k in range(300)]
    rows += [(k, " ".join(f"the x{k}y{j}" for j in range(40)), False) for k in range(300, 310)]
    got = {r.doc_id: r.difference for r in cross_entropy_difference(
        spark.createDataFrame(rows, "doc_id long, text string, target boolean")).collect()}
    assert all(abs(got[k]) < 0.05 for k in range(300, 310))
    assert max(got[k] for k in range(270, 300, 3)) < -0.5 < min(got[k] for k in range(300, 310))


def test_line_similarity_equals_edit_distance():
    rng = random.Random(7)
    for _ in range(2000):
        a = [rng.choice("abcé ") for _ in range(rng.randint(0, 80))]
        b = list(a)
        for _ in range(rng.randint(0, 10)):
            at = rng.randint(0, len(b))
            b[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "x"])
        a, b = "".join(a), "".join(b)
        assert alike(a, b, 0.9) == (edits(a, b) <= (1 - 0.9) * max(len(a), len(b)))


def test_plain_lines():
    assert plain_lines("Ab_c  12,34\tÉté—«x» 007\r\n\n3.14") == ["ab c 0 0 été x 0", "", "0 0"]


def test_lines_with_changed_letters_are_found(spark):
    """Made-up lines of 2 to 50 words, each with a copy in which one to five letters differ, are missing or added."""
    rng = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(3000)]
    lines, want = [], set()
    for k in range(600):
        line = " ".join(rng.choices(names, k=2 + k % 49))
        copy = list(line)
        for at in rng.sample([i for i, c in enumerate(line) if c != " "], rng.randint(1, 5)):
            copy[at] = rng.choice([rng.choice(letters), copy[at] + rng.choice(letters), ""])
        lines += [line, " ".join("".join(copy).split())]
        if edits(*lines[-2:]) <= 0.1 * max(map(len, lines[-2:])) + 1e-9:
            want.add((2 * k + 1, 2 * k))
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {(r.doc_id, r.keep_doc) for r in repeated_lines(table).where("not kept").collect()}
    assert found <= want and len(found) >= 0.98 * len(want) > 400


def test_short_lines_and_null_ids(spark):
    rows = [(None, "red lamp post"), (1, "red lamb post"), (2, "a blue"), (3, "a glue"), (4, None), (5, "red lamp post\n\n")]
    table = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, line string")
    got = {(r.doc_id, r.line): (r.keep_doc, r.kept) for r in repeated_lines(table).collect()}
    assert got == {(None, 0): (None, True), (1, 0): (None, False), (2, 0): (2, True), (3, 0): (3, True), (4, 0): (4, True),
                   (5, 0): (None, False), (5, 1): (5, True), (5, 2): (5, True)}


def test_line_keys_travel_light():
    """Lines have dozens of keys, so what goes with each decides how much is shuffled."""
    from stratus.llm import line_dedup
    rng = random.Random(5)
    lines = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(rng.randint(1, 40))) for _ in range(400)]
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["\n".join(lines)])], ["doc_id", "text"])
    table = pa.Table.from_batches(line_dedup._keys(10, 4)([batch]))
    keys = len(b"".join(table.column("ids").to_pylist())) // 8
    assert keys > 10 * len(lines)
    assert sum(len(v) for name in table.column_names[1:] for v in table.column(name).to_pylist()) <= 24 * keys


def test_outlines_never_part_similar_lines():
    from stratus.llm.line_dedup import may_be_alike, outlines
    rng = random.Random(6)
    for size in (10, 60, 900, 70_000):
        line = "".join(rng.choices("abcdefgh ", k=size))
        other = list(line)
        for at in rng.sample(range(size), size // 10):
            other[at] = rng.choice(["", "x", other[at] + "y"])
        assert may_be_alike(*(outlines([x]) for x in (line, "".join(other))), 0.9).all()
    others = ["".join(rng.choices("abcdefghijklmnopqrst ", k=40)) for _ in range(400)]
    assert may_be_alike(outlines(others[:200]), outlines(others[200:]), 0.9).mean() < 0.1


def test_outlines_part_unlike_lines_of_a_hundred_letters():
    """Unlike lines that pass would join into cells of tens of thousands, compared pair by pair."""
    from stratus.llm.line_dedup import may_be_alike, outlines
    rng = random.Random(21)
    names = ["".join(rng.choices("etaoinsrhldcumfpgw", range(36, 0, -2), k=rng.randint(2, 9))) for _ in range(3000)]
    lines = [" ".join(rng.choices(names, k=40))[:size] for size in (100, 150) for _ in range(400)]
    for same in (lines[:400], lines[400:]):
        assert may_be_alike(outlines(same[:200]), outlines(same[200:]), 0.9).mean() < 0.05


def test_few_edits_are_never_fewer_than_there_are():
    from stratus.llm.line_dedup import few_edits
    rng, seen = random.Random(23), 0
    names = ["".join(rng.choices("abcdef", k=rng.randint(1, 9))) for _ in range(60)]
    for _ in range(1000):
        line = rng.choices(names, k=rng.randint(1, 40))
        other = [rng.choice(names) if rng.random() < 0.1 else word for word in line]
        a, b, most = " ".join(line), " ".join(other), rng.randint(0, 30)
        if few_edits(a, b, most):
            seen += a != b
            assert edits(a, b) <= most
    assert seen > 300


def test_a_round_of_components_shuffles_little(spark, monkeypatch):
    """Each shuffle writes files for every task, which add up over the rounds."""
    edges, plans = spark.range(50).selectExpr("id + 1 as a", "id as b"), []
    checkpoint = type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda self: plans.append(
        self._jdf.queryExecution().executedPlan().toString()) or checkpoint(self))
    assert {r.component for r in components(edges).collect()} == {0}
    assert len(plans) > 2 and max(plan.count("Exchange") for plan in plans) <= 3


def test_new_words_reach_the_tokenizer_together(monkeypatch):
    import os

    from stratus.llm.token_files import WordTokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        codec = WordTokenizer(file.read())
    given, encode = [], codec._encode
    monkeypatch.setattr(codec, "_encode", lambda texts: given.extend(texts) or encode(texts))
    texts = [" ".join(f"{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10 % 10]}{'uvwxyzabcd'[k // 100]}" for k in range(1000)),
             "", " a  b", "\n x \n y", "a\n b", "x.\n\n Y tail ", "\u0120 \u0120a b\u0120"]
    found = codec.encode(texts)
    assert len(given) < 100
    assert [ids.tolist() for ids in found] == [e.ids for e in codec.library.encode_batch(texts, add_special_tokens=False)]


def test_near_copies_that_share_a_key_get_few_links():
    """Made-up lines that all meet under one key need about one link each, however many they are."""
    from stratus.llm import line_dedup
    lines = [f"the blue lamp stands beside the old wooden gate near the river {k:04d}" for k in range(2000)]
    marks, sizes = line_dedup.outlines(lines)
    row = {"part": [0], "keys": [bytes(line_dedup.KEY_BYTES * len(lines))], "marks": [marks.tobytes()],
           "sizes": [sizes.tobytes()], "ids": [np.arange(len(lines)).tobytes()]}
    links = line_dedup._meet(0.9)(pa.table(row))
    assert len(lines) - 1 <= links.num_rows <= 2 * len(lines)


def test_idle_workers_forget_their_words(monkeypatch):
    import time

    from stratus.llm import piece_encoding
    monkeypatch.setattr(piece_encoding, "IDLE_SECONDS", 0.2)
    with open(piece_encoding.default_model(), "rb") as file:
        model = file.read()
    with piece_encoding.borrowed_codec(model) as codec:
        before = codec.encode_joined("seven lamps walk over the river, 1234")
    with piece_encoding.borrowed_codec(model) as again:
        assert again is codec and codec.words and codec.fits
    time.sleep(1)
    assert not (codec.words or codec.runs or codec.fits or codec.words.older)
    assert codec.encode_joined("seven lamps walk over the river, 1234") == before
