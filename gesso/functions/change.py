"""Tracked-column change tests for versioned dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def tracked_change(pairs: Sequence[tuple[Column, Column]], null_safe: bool = False) -> Column:
    """True when any (old, new) pair differs.

    Plain comparison is three-valued: a move to or from null is not a change.
    With ``null_safe`` null is an ordinary value, so such a move is a change.
    """
    if null_safe:
        tests = [~old.eqNullSafe(new) for old, new in pairs]
    else:
        tests = [F.coalesce(old != new, F.lit(False)) for old, new in pairs]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out
