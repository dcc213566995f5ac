"""How the models read their input."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from gesso.plans import models


def test_segments_read_the_orders_once(spark):
    path = tempfile.mkdtemp(prefix="gesso-orders-") + "/orders"
    (spark.range(40).select(F.col("id").alias("order_id"), (F.col("id") % 9).alias("customer_id"),
                            F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("order_date"),
                            (F.col("id") + 1).cast("decimal(10,2)").alias("total_amount"))
     .write.parquet(path))
    features = models.rfm_features(spark.read.parquet(path), spark.range(8).toDF("customer_id"))
    assert features.inputFiles() == []
    found = {r.customer_id: tuple(r)[1:] for r in features.collect()}
    assert len(found) == 8
    assert found[3] == (1, 5, 3 + 12 + 21 + 30 + 39 + 5)


def test_examples_of_one_large_customer_are_dealt_over_tasks(spark):
    examples = spark.range(4000).select(F.col("id").alias("order_id"), F.lit(7).alias("customer_id"))
    sizes = [r["count"] for r in models.deal_evenly(examples, 4000, per_task=250)
             .groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 16 and max(sizes) < 400
