"""Conform rows to a declared schema, and fill declared defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gesso.schema import TableSpec


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns by name, in its order, cast to its types.

    Casts follow ANSI rules, so a value that does not convert fails the job
    rather than turning into null. An empty input gives an empty typed table.
    """
    missing = [c for c in spec.names if c not in df.columns]
    if missing:
        raise ValueError(f"{spec.name}: input lacks columns {missing}")
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the declared default for each column the rows omit.

    Only absent columns are filled; a column that is present keeps its
    explicit nulls (unlike ``fillna``). Columns without a default become null.
    """
    out = df
    for c in spec.columns:
        if c.name not in out.columns:
            value = F.lit(c.default) if c.has_default else F.lit(None)
            out = out.withColumn(c.name, value.cast(c.dtype))
    return conform(out, spec)


def empty_table(spark, spec: TableSpec) -> DataFrame:
    """An empty DataFrame with the spec's schema."""
    return spark.createDataFrame([], spec.struct())
