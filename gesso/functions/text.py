"""Text helpers: width cuts, white-space trimming and identity normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends before a value is tested or parsed:
# space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cut(col: Column | str, width: int | None) -> Column:
    """The first ``width`` characters, as a cast to a width-limited text type does.

    Spark's own cast to ``varchar(n)`` does not truncate, so the cut is explicit.
    Characters are Unicode code points; a leading space counts as one.
    """
    c = _c(col)
    return c if width is None else F.substring(c, 1, width)


def trim_ws(col: Column | str) -> Column:
    """Remove surrounding white space (not only the space character)."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def is_blank(col: Column | str) -> Column:
    """True when null, empty or only white space."""
    c = _c(col)
    return c.isNull() | (trim_ws(c) == F.lit(""))


def normalize_email(col: Column | str) -> Column:
    """Trimmed and lower-cased email, the form two records of one person share."""
    return F.lower(trim_ws(col))


def phone_tail(col: Column | str, digits: int = 7) -> Column:
    """The last ``digits`` digits of a phone number, or null when it has fewer."""
    only_digits = F.regexp_replace(_c(col), r"[^0-9]", "")
    return F.when(F.length(only_digits) >= digits,
                  F.substring(only_digits, -digits, digits))
