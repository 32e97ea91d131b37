"""The corpus jobs over the stored tables, one function per job, taking (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.byte_encoding import byte_round_trip
from stratus.llm.decontaminate import benchmark_leaks
from stratus.llm.exact_dedup import exact_duplicates
from stratus.llm.jaccard_join import near_duplicates
from stratus.llm.line_dedup import repeated_lines
from stratus.llm.lm_scoring import cross_entropy_difference
from stratus.llm.piece_encoding import default_model, encode_pieces
from stratus.llm.shard_tree import assign_shards, even_tree
from stratus.llm.token_files import token_round_trip
from stratus.llm.toxicity import toxicity_report
from stratus.llm.warc_archive import archive_round_trip
from stratus.session import prepare_session
from stratus.sources.tables import read_table

#: Up to so many document ids, 16 MB, are sent to every task.
BROADCAST_IDS = 1_000_000


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, name)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for each text, blanks evened out, and how many have it."""
    return exact_duplicates(_table(spark, root, "documents"))


def token_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as packed token ids and read every document's ids back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_round_trip(_table(spark, root, "documents"), tokenizer)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 percent or more."""
    return near_duplicates(_table(spark, root, "documents"), words_per_shingle=3, percent=90)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place the corpus in 40 shards, and show where it would lie with one more."""
    return assign_shards(_table(spark, root, "documents"), even_tree(40), even_tree(41))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to SentencePiece ids and decode it again."""
    return encode_pieces(_table(spark, root, "documents"), default_model())


def byte_encoding_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode it again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_round_trip(_table(spark, root, "documents"), ranks)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every web page as a WARC record, equal pages once, and read them back."""
    return archive_round_trip(_table(spark, root, "pages"))


def target_likeness(spark: SparkSession, root: str) -> DataFrame:
    """How much more each document reads like those labelled good than like all."""
    good = _table(spark, root, "labels").where("quality = 1").select("doc_id").distinct().checkpoint()
    if good.count() <= BROADCAST_IDS:  # else a shuffle brings texts and labels together
        good = F.broadcast(good)
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return cross_entropy_difference(docs.join(good.withColumn("target", F.lit(True)), "doc_id", "left"))


def leaked_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur in the corpus, word for word or nearly."""
    return benchmark_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    return toxicity_report(_table(spark, root, "documents"), _table(spark, root, "labels"))


def corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """Which lines of the corpus repeat an earlier one, word for word or nearly."""
    return repeated_lines(_table(spark, root, "documents"))
