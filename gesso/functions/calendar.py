"""Calendar parts of a date, as the date dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gesso.functions.text import _c


def date_parts(col: Column | str) -> dict[str, Column]:
    """Day, month, calendar year, quarter and ISO week number of a date.

    The year is the calendar year even where the ISO week belongs to the
    neighbouring year (2024-12-30 is week 1 of year 2024).
    """
    d = _c(col)
    return {
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "year": F.year(d),
        "quarter": F.quarter(d),
        "week_of_year": F.weekofyear(d),
    }


def month_start(col: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_c(col), "month")
