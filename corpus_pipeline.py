"""The corpus pipeline: toxic texts, copies and near copies, and benchmark leaks go, then
the rest is encoded.

Each stage takes the documents that the one before kept, and is written and read again
before the next, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.llm.decontaminate import without_leaks
from stratus.llm.exact_dedup import without_copies
from stratus.llm.jaccard_join import one_per_group
from stratus.llm.piece_encoding import default_model, encode_pieces
from stratus.llm.toxicity import without_toxic
from stratus.session import prepare_session, run_dir
from stratus.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not score as toxic."""
    prepare_session(spark)
    return without_toxic(docs, read_table(spark, root, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts the document with the least id."""
    prepare_session(spark)
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of similar texts the document with the least id."""
    prepare_session(spark)
    return one_per_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a benchmark passage."""
    prepare_session(spark)
    return without_leaks(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of the remaining documents, with the checksums of the round trip."""
    prepare_session(spark)
    return encode_pieces(docs, default_model(), keep_text=True).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; what each keeps is stored in the shared folder."""
    prepare_session(spark)
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        folder = run_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
