"""Key and column constraint checks, run as jobs before anything is written.

Parquet enforces neither primary keys, foreign keys, NOT NULL nor widths, so
each rule becomes an aggregate that counts violating rows. All results share
one shape, ``(table_name, rule, column_name, parent_table, n_rows)``, and a
whole report is one union, computed in a single action.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gesso.schema import TableSpec

REPORT_SCHEMA = "table_name string, rule string, column_name string, parent_table string, n_rows bigint"


def primary_key_violations(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Rows whose key is null or shared with another row (every such row counts)."""
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    bad = F.when(any_null | (F.col("__n") > 1), F.col("__n")).otherwise(F.lit(0))
    return counted.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), F.lit("primary_key").alias("rule"),
        F.lit(",".join(key)).alias("column_name"), F.lit(None).cast("string").alias("parent_table"),
        "n_rows")


def foreign_key_violations(child: DataFrame, table_name: str, column: str,
                           parent: DataFrame, parent_table: str, parent_column: str) -> DataFrame:
    """Child rows whose non-null reference is missing from the parent's key.

    References are counted before the lookup, so many rows of one parent travel as one.
    """
    keys = parent.select(F.col(parent_column).alias("__k")).where(F.col("__k").isNotNull())
    references = (child.select(F.col(column).alias("__ref")).where(F.col("__ref").isNotNull())
                  .groupBy("__ref").agg(F.count(F.lit(1)).alias("__n")))
    orphans = references.join(keys, F.col("__ref") == F.col("__k"), "left_anti")
    return orphans.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), F.lit("foreign_key").alias("rule"),
        F.lit(column).alias("column_name"), F.lit(parent_table).alias("parent_table"), "n_rows")


def column_violations(df: DataFrame, spec: TableSpec, table_name: str | None = None) -> DataFrame:
    """NOT NULL and width violations of every constrained column, zeros included."""
    name = table_name or spec.name
    rules: list[tuple[str, str, object]] = []
    for col in spec.columns:
        if not col.nullable:
            rules.append((col.name, "not_null", F.col(col.name).isNull()))
        if col.width is not None:
            rules.append((col.name, "width", F.length(F.col(col.name)) > col.width))
    if not rules:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"__r{i}")
            for i, (_, _, cond) in enumerate(rules)]
    totals = df.agg(*aggs)
    stack = ", ".join(f"'{c}', '{r}', __r{i}" for i, (c, r, _) in enumerate(rules))
    return totals.selectExpr(f"stack({len(rules)}, {stack}) as (column_name, rule, n_rows)").select(
        F.lit(name).alias("table_name"), "rule", "column_name",
        F.lit(None).cast("string").alias("parent_table"), F.col("n_rows").cast("bigint"))


def key_report(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Every primary-key and foreign-key check of the given tables.

    ``tables`` maps spec names to DataFrames; a foreign key is checked when its
    parent is among them.
    """
    parts: list[DataFrame] = []
    for name, df in tables.items():
        spec = specs[name]
        parts.append(primary_key_violations(df, name, spec.primary_key))
        for fk in spec.foreign_keys:
            if fk.parent in tables:
                parts.append(foreign_key_violations(df, name, fk.column, tables[fk.parent],
                                                    fk.parent, fk.parent_column))
    return reduce(DataFrame.unionByName, parts)


def table_report(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec],
                 key_columns: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Every primary-key, foreign-key, not-null and width check of the given tables."""
    columns = [column_violations(df, specs[name], name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, columns, key_report(tables, specs))


def require_clean(report: DataFrame) -> None:
    """Raise when any check found violations (nothing should be written then)."""
    bad = report.where(F.col("n_rows") > 0).collect()
    if bad:
        lines = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.n_rows}" for r in bad)
        raise ValueError(f"constraint violations: {lines}")
