"""Generic projections and predicates: field selection, JSON keys, half-open ranges, keyed JSON."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.json import json_object, typed


def project_fields(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                   rename: Mapping[str, str] | None = None) -> DataFrame:
    """Keep listed columns (all when None), drop others if present, then rename."""
    out = df.select(*keep) if keep else df
    out = out.drop(*[c for c in drop if c in out.columns])
    return out.withColumnsRenamed(dict(rename)) if rename else out


def json_key_filter(df: DataFrame, col: str, key: str, value_name: str = "value") -> DataFrame:
    """Rows whose JSON object in ``col`` has the top-level ``key`` (even holding JSON null),
    with that key's value as JSON text (NULL for JSON null)."""
    value = F.try_variant_get(json_object(col), f"$['{key}']", "variant")
    found = df.select("*", F.inline(F.array(F.struct(value.alias("_value"))))).where("_value is not null")
    text = F.schema_of_variant("_value") == "STRING"  # else numbers stay as they are written
    value = F.when(text, F.to_json("_value")).when(~F.is_variant_null("_value"), F.get_json_object(col, f"$['{key}']"))
    return found.withColumn(value_name, value).drop("_value")


def range_overlap(lo, hi, q_lo, q_hi) -> Column:
    """Half-open [lo, hi) overlaps [q_lo, q_hi): empty or touching ranges never overlap.

    A NULL ``hi`` is unbounded above and a NULL ``lo`` unbounded below.
    """
    lo = F.col(lo) if isinstance(lo, str) else lo
    hi = F.col(hi) if isinstance(hi, str) else hi
    q_lo = q_lo if isinstance(q_lo, Column) else F.lit(q_lo)
    q_hi = q_hi if isinstance(q_hi, Column) else F.lit(q_hi)
    non_empty = lo.isNull() | hi.isNull() | (lo < hi)
    return non_empty & (lo.isNull() | (lo < q_hi)) & (hi.isNull() | (q_lo < hi))


def json_entries(df: DataFrame, col: str, value_schema: T.StructType, key_name: str = "key") -> DataFrame:
    """The entries of a JSON object keyed by record name, one row per entry.

    The keys need not be known.  ``entry`` holds the fields of ``value_schema``, NULL where
    absent or of another type; text that is not exactly one JSON object has no entries.
    """
    held = df.select("*", F.inline(F.array(F.struct(json_object(col).alias("_document"))))).drop(col)
    entries = held.lateralJoin(df.sparkSession.tvf.variant_explode(F.col("_document").outer()))
    return entries.select(*[c for c in held.columns if c != "_document"], F.col("key").alias(key_name),
                          typed(F.col("value"), value_schema).alias("entry"))
