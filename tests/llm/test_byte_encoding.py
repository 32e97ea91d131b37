"""Byte-level encoding against the library that defines it."""

import hashlib
import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stratus.llm.byte_encoding import PATTERN, ByteCodec, byte_round_trip, encode_bytes, newer_letters, read_ranks


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def pair(request):
    with open(_file(request.param), "rb") as file:
        codec = ByteCodec(read_ranks(file.read()), newer=newer_letters())
    return codec, tiktoken.Encoding("same", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


@settings(max_examples=500, deadline=None)
@given(text=st.text(st.characters(exclude_categories=["Cs"])) | st.text("ab c'st\n 1é漢"))
def test_ids_equal_the_library(pair, text):
    codec, library = pair
    assert codec.encode(text) == library.encode_ordinary(text)
    assert codec.decode(codec.encode(text)) == text.encode()


def test_runs_without_blanks_equal_the_library(pair):
    codec, library = pair
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choices(["a", "the", "ing", "er", "я", "中", "ion", "zz"], k=rng.randint(1, 200)))
        assert codec.encode(text) == library.encode_ordinary(text)


def test_letters_of_newer_unicode_versions_are_other_signs(pair):
    codec, library = pair
    for letter in newer_letters()[::500]:
        text = f"ab{letter}c {letter}{letter} 1{letter}"
        assert codec.encode(text) == library.encode_ordinary(text)


def test_table_of_odd_texts(spark, pair):
    texts = ["one two", None, "", "one two", "ab" * 200_000, " \n\n  x", "<|endoftext|>"]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)] + [(None, "no id", 0)],
                                 "doc_id long, text string, ids int")
    with open(_file("byte_bpe_50k.tiktoken"), "rb") as file:
        library = tiktoken.Encoding("same", pat_str=PATTERN, mergeable_ranks=read_ranks(file.read()), special_tokens={})
    found = {r.doc_id: (r.ids, bytes(r.decoded)) for r in encode_bytes(docs, _file("byte_bpe_50k.tiktoken")).collect()}
    digests = {r.doc_id: tuple(r)[1:] for r in byte_round_trip(docs, _file("byte_bpe_50k.tiktoken")).collect()}
    for k, text in [*enumerate(texts), (None, "no id")]:
        ids, data = library.encode_ordinary(text or ""), (text or "").encode()
        assert found[k] == (ids, data)
        assert digests[k] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                              hashlib.sha256(data).hexdigest())
    assert byte_round_trip(docs.limit(0), _file("byte_bpe_50k.tiktoken")).collect() == []
