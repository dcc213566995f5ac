"""Parsers from staged text to typed values, null where the text is not valid.

The feeds are staged as text; these expressions decide validity and convert in
one pass. Each returns null for text of the wrong form, so a caller can both
quarantine (``parsed.isNull()``) and load (``parsed``) from the same column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gesso.functions.text import trim_ws

# Money and integer forms accepted by the loads.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
INT_PATTERN = r"^-?[0-9]+$"
# Month-first dates: one- or two-digit month and day, four-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_money(col: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Decimal amount rounded half away from zero, or null.

    Null when the trimmed text is not an optional minus, digits and optionally
    a point and digits, or when the rounded amount does not fit the type.
    """
    t = trim_ws(col)
    # The cast parses the text exactly and rounds once, half up (away from
    # zero); try_cast gives null when the rounded amount overflows the type.
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def parse_int(col: Column | str) -> Column:
    """32-bit integer, or null when not an optional minus and digits in range."""
    t = trim_ws(col)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def parse_mdy_date(col: Column | str) -> Column:
    """Date written month/day/year, or null for another form or a date that does not exist."""
    t = trim_ws(col)
    return F.when(t.rlike(MDY_PATTERN), F.try_to_date(t, "M/d/yyyy"))
