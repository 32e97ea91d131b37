"""Text expressions: names, key-value text, email shape, sizes, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first, last) -> Column:
    """'first last'; NULL when either part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(_col(first), F.lit(" "), _col(last))


# One "key"=>"value" pair of key-value text; backslash escapes are allowed inside quotes.
_PAIR = r'"((?:[^"\\]|\\.)*)"\s*=>\s*"((?:[^"\\]|\\.)*)"'


def map_lookup(c, key: str) -> Column:
    """The value of ``key`` in text of "k"=>"v" pairs; NULL if the text is NULL or lacks it.

    Keys match exactly; when a key repeats, its first value wins.
    """
    c = _col(c)
    keys = F.regexp_extract_all(c, F.lit(_PAIR), 1)
    values = F.regexp_extract_all(c, F.lit(_PAIR), 2)
    pos = F.array_position(keys, F.lit(key))
    return F.when(pos > 0, F.element_at(values, pos.cast("int")))


def email_is_well_shaped(c) -> Column:
    """True when the whole text is  non-space+ '@' non-space+ '.' non-space+ ; not trimmed."""
    return _col(c).rlike(r"^\S+@\S+\.\S+\z")


def round_half_away(c, places: int = 2) -> Column:
    """Round half away from zero on the value's shortest decimal form."""
    return F.round(_col(c), places)


_UNITS = ("B", "KiB", "MiB", "GiB", "TiB")


def readable_size(c) -> Column:
    """Bytes as text with binary units: '512 B', '1.50 KiB', ... up to TiB.

    The unit is the largest power of 1024 not above the value; the quotient is
    rounded half up to two decimals in exact decimal arithmetic.
    """
    b = _col(c).cast("long")
    expr = F.concat(b.cast("string"), F.lit(" B"))
    for k in range(1, len(_UNITS)):
        scaled = F.round(b.cast("decimal(38,6)") / F.lit(1024 ** k).cast("decimal(38,0)"), 2)
        expr = F.when(b >= F.lit(1024 ** k),
                      F.concat(scaled.cast("decimal(38,2)").cast("string"),
                               F.lit(" " + _UNITS[k]))).otherwise(expr)
    return expr
