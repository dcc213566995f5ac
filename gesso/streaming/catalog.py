"""Ingest staged catalog fragments as they arrive.

Fragments of catalog files arrive as Parquet files with the staged schema
(twelve text columns, file name and line number), in any order; a fragment
may arrive twice. Each (source_file, line_no) counts once: the stream keeps
the lines it has seen as state. Each micro-batch types its valid lines and
sets the invalid ones aside with their reason, writing both per batch, so a
replayed batch replaces its own earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gesso.plans import validate
from gesso.sources.feeds import CATALOG_COLUMNS
from gesso.streaming.common import read_folder, start, use_state_store, write_batch

STAGED_SCHEMA = ", ".join(f"{c} string" for c in CATALOG_COLUMNS) + ", source_file string, line_no int"
TYPED_COLUMNS = ["source_file", "line_no", "category_name", "category_description", "product_name",
                 "product_description", "price", "stock_quantity", "inventory_quantity", "location",
                 "order_date", "total_amount", "shipment_date", "status"]


def _ingest_batch(batch: DataFrame, batch_id: int, staged_dir: str, quarantine_dir: str) -> None:
    rows = batch.persist()
    write_batch(validate.typed_catalog(rows).select(*TYPED_COLUMNS), staged_dir, batch_id)
    write_batch(validate.catalog_quarantine(rows), quarantine_dir, batch_id)
    rows.unpersist()


def start_catalog_ingest(spark: SparkSession, input_dir: str, checkpoint: str, staged_dir: str,
                         quarantine_dir: str, trigger_once: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start (or resume) ingesting catalog fragments."""
    use_state_store(spark)
    lines = (read_folder(spark, input_dir, STAGED_SCHEMA, max_files_per_trigger)
             .dropDuplicates(["source_file", "line_no"]))
    writer = lines.writeStream.outputMode("append").foreachBatch(
        lambda df, batch_id: _ingest_batch(df, batch_id, staged_dir, quarantine_dir))
    return start(writer, checkpoint, trigger_once)


def ingested_lines(spark: SparkSession, staged_dir: str) -> DataFrame:
    """The typed valid lines ingested so far."""
    return spark.read.parquet(staged_dir).select(*TYPED_COLUMNS)


def quarantined_lines(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The invalid lines set aside so far, with their reason."""
    return spark.read.parquet(quarantine_dir).select("source_file", "line_no", "reason")

