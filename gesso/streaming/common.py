"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gesso.sources.tables import is_missing

# Keyed state (seen ids, running aggregates) lives in RocksDB on local disk,
# with changelog checkpoints to the shared checkpoint folder, so it may grow
# beyond executor memory.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_state_store(spark: SparkSession) -> None:
    """Apply the state store settings (before a query first starts)."""
    for k, v in STATE_STORE_CONF.items():
        spark.conf.set(k, v)


def read_folder(spark: SparkSession, folder: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start(writer: DataStreamWriter, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    """Start a query with its checkpoint; with ``trigger_once`` run what is available."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own folder, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def latest_per_key(spark: SparkSession, folder: str, schema: str, key: list[str]) -> DataFrame:
    """The most recent batch's row for each key of a folder of per-batch writes."""
    try:
        rows = spark.read.schema(schema + ", batch bigint").parquet(folder)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)
    best = rows.groupBy(*key).agg(F.max("batch").alias("batch"))
    return rows.join(best, [*key, "batch"], "left_semi").drop("batch")
