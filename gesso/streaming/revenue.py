"""Daily order count and revenue, maintained from the orders stream.

Orders may arrive in any batch sizes, twice, and dated far in the past; none
is dropped for lateness. The stream keeps the ids it has counted as state, so
a repeat is ignored however late it comes, and aggregates per order date in
update mode: each micro-batch emits only the days it changed, written per
batch, and the latest row per day is the day's total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gesso.streaming.common import latest_per_key, read_folder, start, use_state_store, write_batch

ORDERS_SCHEMA = ("order_id bigint, customer_id bigint, product_id bigint, order_date date, "
                 "total_amount decimal(10,2)")
DAILY_SCHEMA = "order_date date, orders bigint, revenue decimal(20,2)"


def daily_revenue_updates(orders: DataFrame) -> DataFrame:
    """Streaming aggregate of distinct orders per order date."""
    return (orders.dropDuplicates(["order_id"])
            .groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").cast("decimal(20,2)").alias("revenue")))


def start_daily_revenue(spark: SparkSession, input_dir: str, checkpoint: str, output_dir: str,
                        trigger_once: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start (or resume) the daily revenue stream."""
    use_state_store(spark)
    updates = daily_revenue_updates(read_folder(spark, input_dir, ORDERS_SCHEMA,
                                                max_files_per_trigger))
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_batch(df, output_dir, batch_id)))
    return start(writer, checkpoint, trigger_once)


def daily_revenue(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current total per day: each day's row from its latest batch."""
    return latest_per_key(spark, output_dir, DAILY_SCHEMA, ["order_date"])
