"""Seeded pseudo-random values that depend only on the seed and row values.

``rand(seed)`` depends on how rows are split into partitions; these hashes do
not, so a seeded pick or sample is the same however the data is laid out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gesso.functions.text import _c

# 2**53: the unit value keeps 53 bits, the precision of a double.
_UNIT_BUCKETS = 1 << 53


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """64-bit hash of the seed and the values (null-safe, order-sensitive)."""
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), *[_c(c) for c in cols])


def seeded_unit(seed: int, *cols: Column | str) -> Column:
    """A value in [0, 1), uniform over rows with distinct values."""
    return F.pmod(seeded_hash(seed, *cols), F.lit(_UNIT_BUCKETS)).cast("double") / float(_UNIT_BUCKETS)


def seeded_index(seed: int, n: Column | int, *cols: Column | str) -> Column:
    """An integer in 1..n, uniform over rows with distinct values."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return (F.floor(seeded_unit(seed, *cols) * n_col) + 1).cast("bigint")
