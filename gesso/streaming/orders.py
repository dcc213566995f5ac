"""Continuous append of new source orders to the orders fact.

An order is appended once per order id, and only when its customer and
product are known to the warehouse dimensions (a static lookup joined to the
stream). Ids already appended are kept as state, so repeats and restarts add
nothing; the file sink's commit log makes each micro-batch's append
exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gesso.streaming.common import read_folder, start, use_state_store
from gesso.streaming.revenue import ORDERS_SCHEMA


def resolvable_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct orders whose customer_id and product_id are in the dimensions."""
    known_customers = customers.select("customer_id").distinct()
    known_products = products.select("product_id").distinct()
    return (orders.join(known_customers, "customer_id", "left_semi")
            .join(known_products, "product_id", "left_semi")
            .dropDuplicates(["order_id"])
            .select("order_id", "customer_id", "product_id", "order_date", "total_amount"))


def start_order_sync(spark: SparkSession, input_dir: str, customers: DataFrame,
                     products: DataFrame, checkpoint: str, fact_dir: str,
                     trigger_once: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start (or resume) appending resolvable new orders to the fact at ``fact_dir``."""
    use_state_store(spark)
    stream = resolvable_orders(read_folder(spark, input_dir, ORDERS_SCHEMA, max_files_per_trigger),
                               customers, products)
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", fact_dir)
    return start(writer, checkpoint, trigger_once)


def synced_orders(spark: SparkSession, fact_dir: str) -> DataFrame:
    """The orders the stream has appended (committed batches only)."""
    return spark.read.parquet(fact_dir)
