"""Strict reading of JSON text: one object and nothing else, fields only of their own type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BLANK = r"[ \t\r\n]*"


def json_object(text) -> Column:
    """The text as a VARIANT if it is exactly one JSON object, else NULL.

    The parser stops after the first value.  Inside a list and inside an object, what
    follows is an error at least once: a comma and a value only fit the list.
    Names given twice count with their last value.
    """
    c = F.col(text) if isinstance(text, str) else text
    inside = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    ends = c.rlike(rf"\A[^}}]*\}}{_BLANK}\z")  # with its first closing brace, so nothing can follow
    alone = ends | F.try_parse_json(F.concat(F.lit('{"x":'), c, F.lit("}"))).isNotNull()
    return F.when(c.rlike(rf"\A{_BLANK}\{{") & alone, F.try_variant_get(inside, "$[0]", "variant"))


def utf8_text(data) -> Column:
    """Bytes as text, NULL if they are not UTF-8."""
    c = (F.col(data) if isinstance(data, str) else data).cast("string")
    return F.when(F.is_valid_utf8(c), c)


def typed(document: Column, kind: T.DataType, path: str = "$") -> Column:
    """The value at ``path`` of a VARIANT, NULL if it is absent or of another JSON type.

    Whole numbers fit every number type; a text is never read as a number, nor the reverse.
    An object is a struct whose absent fields are NULL.
    """
    if isinstance(kind, T.StructType):
        return F.struct(*[typed(document, f.dataType, f"{path}['{f.name}']").alias(f.name) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return F.transform(F.try_variant_get(document, path, "array<variant>"), lambda x: typed(x, kind.elementType))
    found = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
    if isinstance(kind, T.StringType):
        fits = found == "STRING"
    elif isinstance(kind, (T.DoubleType, T.FloatType, T.DecimalType)):
        fits = found.rlike("^(BIGINT|DOUBLE|DECIMAL)")
    else:
        fits = found == {"boolean": "BOOLEAN"}.get(kind.simpleString(), "BIGINT")
    return F.when(fits, F.try_variant_get(document, path, kind.simpleString()))


def with_parsed_json(df: DataFrame, column, schema: T.StructType, name: str) -> DataFrame:
    """Add ``name``: the JSON object in ``column`` read with ``schema``, parsed once per row.

    A field that is absent or of another type is NULL and leaves the others as they are;
    text that is not exactly one JSON object gives NULL fields only.  The object passes
    through a one-element generator, so that the optimizer does not parse it again for
    every field or filter.
    """
    parsed = df.select("*", F.inline(F.array(F.struct(json_object(column).alias("_document")))))
    return parsed.select("*", F.inline(F.array(F.struct(typed(F.col("_document"), schema).alias(name))))).drop("_document")
