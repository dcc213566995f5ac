"""Dense, repeatable surrogate keys.

A global ``row_number()`` funnels every row through one task, and
``monotonically_increasing_id`` changes with the partitioning. Instead the rows
are range-partitioned and sorted on a total order, written with their partition
and position so that the sampled range bounds and row placement are fixed, and
numbered as the partition's running offset plus the row's position inside it.
Only one small row per partition reaches the driver-side plan (the offsets), and
the key of a row depends on the rows and the order alone, not on the input's layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gesso.session import stored

_PID = "__key_pid"
_POS = "__key_pos"


def _order_columns(df: DataFrame, order_by: Sequence[Column | str] | None) -> list[Column]:
    if order_by is None:
        order_by = df.columns
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def dense_keys(df: DataFrame, key: str, order_by: Sequence[Column | str] | None = None,
               start: int | Column = 0, partitions: int | None = None) -> DataFrame:
    """Add ``key`` numbered start+1, start+2, ... in ``order_by`` order.

    ``order_by`` must be a total order over the rows (by default all columns,
    which is total for distinct rows); ties would make the numbering depend on
    the input order. ``start`` continues an existing numbering, for example
    the current maximum key of a dimension.
    """
    order = _order_columns(df, order_by)
    # Without an explicit count adaptive execution may merge neighbouring
    # ranges of a small input; merged ranges stay contiguous and are sorted.
    ranged = (df.repartitionByRange(partitions, *order) if partitions
              else df.repartitionByRange(*order))
    ranged = ranged.sortWithinPartitions(*order)
    # monotonically_increasing_id = partition index << 33 | position in partition.
    tagged = stored(ranged.withColumn(_PID, F.spark_partition_id())
                    .withColumn(_POS, F.monotonically_increasing_id()
                                - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    offsets = (tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__key_n"))
               .withColumn("__key_off",
                           F.coalesce(F.sum("__key_n").over(
                               Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
                               F.lit(0)))
               .drop("__key_n"))
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    # One row per partition: a size known before the join, safe to broadcast.
    return (tagged.join(F.broadcast(offsets), _PID)
            .withColumn(key, (start_col + F.col("__key_off") + F.col(_POS) + 1).cast("bigint"))
            .drop(_PID, _POS, "__key_off")
            .select(key, *df.columns))
