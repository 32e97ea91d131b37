"""Exact duplicates by deterministic block naming, in DataFrame operations only.

A text is cut into blocks of fixed size.  Equal blocks get the same integer, different
ones different integers; then neighbouring integers are named in pairs, level by level,
until one integer is left for each text.  Names stand for contents compared in full, so
two texts share one exactly if they are equal: no hash decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.groups import join_group_totals, with_group_totals

#: Runs of ASCII blanks other than a single space.
BLANK_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_CARRIED = ["row", "pos", "blocks", "id", "digest"]


def normalised(text) -> F.Column:
    """The text with every run of ASCII blanks as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANK_RUNS, " ")


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Give rows that are equal in `keys` one integer name, the least position among them.

    The result is checkpointed: a name must not change when a lost task runs again.
    """
    return with_group_totals(rows.withColumn("_at", F.monotonically_increasing_id()), keys, _CARRIED,
                     name=(F.min("_at"), F.min)).checkpoint()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = 4096) -> DataFrame:
    """One row per document: which document stays for its text, and how many have it.

    Texts are equal when they are after replacing each run of ASCII blanks by one space.
    Returns doc_id, keep_id (the least id with that text), group_size, kept,
    text_sha256.  Null texts are empty texts; repeated rows count each, and all rows with
    the least id are kept; a null id is kept only if no other row has the text.
    """
    text = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    data = F.col("text").cast("binary")
    blocks = F.greatest(F.lit(1), F.ceil(F.octet_length("text") / block_bytes)).cast("int")
    cut = (text.select("id", F.sha2("text", 256).alias("digest"), data.alias("data"), blocks.alias("blocks"))
           .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("pos"))
           .select("id", "digest", "blocks", "pos", F.monotonically_increasing_id().alias("row"),
                   F.substr("data", F.col("pos") * block_bytes + 1, F.lit(block_bytes)).alias("block"))
           .withColumn("row", F.col("row") - F.col("pos")))
    level, parts = _named(cut, ["block"]), []
    longest = level.agg(F.max("blocks")).first()[0] or 1
    for depth in range(longest.bit_length() + 1):
        parts.append(level.where("blocks = 1").select("id", "digest", "name", F.lit(depth).alias("depth")))
        if longest == 1:
            break
        pairs = (level.where("blocks > 1").groupBy("row", F.shiftright("pos", 1).alias("pos"))
                 .agg(F.min(F.struct("pos", "name")).alias("left"), F.max(F.struct("pos", "name")).alias("right"),
                      F.first("id").alias("id"), F.first("digest").alias("digest"),
                      F.ceil(F.first("blocks") / 2).cast("int").alias("blocks"))
                 .withColumn("right", F.when(F.col("left.pos") != F.col("right.pos"), F.col("right.name")))
                 .withColumn("left", F.col("left.name")))
        level, longest = _named(pairs, ["left", "right"]), (longest + 1) // 2
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    found = join_group_totals(whole, ["depth", "name"], ["id", "digest"],
                              keep_id=F.min("id"), group_size=F.count("*"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose text no row with a smaller doc_id has, all columns kept."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
