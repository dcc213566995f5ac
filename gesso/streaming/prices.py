"""Price changes applied to the versioned product dimension as they arrive.

Changes may arrive late (dated inside an already closed interval), twice, and
in any batch sizes. Each micro-batch appends its rows to a change log
(partitioned by a hash of the product name) and rebuilds, from the start
state and every logged change of those names, the history of the products
whose names the batch touches; the other products' versions carry over.
The rewritten name buckets are written as a new committed run per batch, so
the dimension is never changed in place, a batch rewrites only the buckets
it touches, and a replayed batch rewrites the same run. Once all changes
have arrived the dimension equals the batch history over the whole log.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gesso import schema
from gesso.plans.product_history import HISTORY_START, apply_price_changes, open_product_versions
from gesso.schema import Col, TableSpec
from gesso.sources.tables import is_missing
from gesso.streaming.common import read_folder, start

CHANGES_SCHEMA = ("change_id bigint, product_name string, price decimal(10,2), "
                  "product_description string, changed_at timestamp_ntz")
# The change log is partitioned by a hash of the product name, so a batch
# reads back only the part of the log its names fall in.
LOG_BUCKETS = 256
VERSIONS = TableSpec(
    "dim_product",
    (Col("product_scd_id", "bigint"), Col("product_id", "bigint"), Col("category_id", "bigint"),
     Col("supplier_id", "bigint"), Col("product_name", "string"),
     Col("product_description", "string"), Col("price", schema.MONEY),
     Col("start_date", "timestamp_ntz"), Col("end_date", "timestamp_ntz"),
     Col("current_flag", "boolean")),
    ("product_scd_id",),
)


class PriceHistoryStream:
    """Applies streamed price changes; state lives in ``state_dir``.

    ``changes/batch=<id>/bucket=<b>`` holds the change log and
    ``dim/run=<id>/bucket=<b>`` the versions of the name buckets batch ``id``
    rewrote, made visible by a commit record in ``_commits`` written after
    the data. A bucket's current versions are those of the latest committed
    run that wrote it, or the start state if none did; a batch reads and
    rewrites only the buckets its names fall in.
    """

    def __init__(self, spark: SparkSession, products: DataFrame, state_dir: str,
                 as_of: str = HISTORY_START):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.initial = (open_product_versions(products, as_of).select(*VERSIONS.names)
                        .withColumn("bucket", _bucket()))
        self._commits: list[tuple[int, int, int]] | None = None

    # ---------------------------------------------------------- commits
    def commits(self, before: int | None = None) -> list[tuple[int, int, int]]:
        """(run, bucket, largest version key so far) of each bucket's latest committed write.

        ``before`` leaves out that run and later ones: a replayed batch must not
        build on what its earlier attempt wrote and is about to replace.
        """
        stale = before is not None and any(run >= before for run, *_ in self._commits or [])
        if self._commits is None or stale:
            try:
                records = self.spark.read.parquet(f"{self.state_dir}/_commits")
            except AnalysisException as error:
                if not is_missing(error):
                    raise
                self._commits = []
                return self._commits
            if before is not None:
                records = records.where(F.col("run") < before)
            rows = records.groupBy("bucket").agg(F.max("run").alias("run"), F.max("top").alias("top"))
            self._commits = [(r["run"], r["bucket"], r["top"]) for r in rows.collect()]
        return self._commits

    def _latest_runs(self, buckets: list[int] | None = None) -> dict[int, int]:
        latest: dict[int, int] = {}
        for run, bucket, _ in self.commits():
            if (buckets is None or bucket in buckets) and run >= latest.get(bucket, -1):
                latest[bucket] = run
        return latest

    def _top(self) -> int:
        tops = [top for _, _, top in self.commits()]
        if tops:
            return max(tops)
        return int(self.initial.agg(F.coalesce(F.max("product_scd_id"), F.lit(0))).first()[0])

    # ---------------------------------------------------------- versions
    def current(self, buckets: list[int] | None = None) -> DataFrame:
        """Current versions (with their bucket) of ``buckets``, or of all buckets."""
        latest = self._latest_runs(buckets)
        fresh = self.initial.where(~F.col("bucket").isin(list(latest)))
        if buckets is not None:
            fresh = fresh.where(F.col("bucket").isin(buckets))
        if not latest:
            return fresh
        paths = [f"{self.state_dir}/dim/run={run}/bucket={b}" for b, run in latest.items()]
        written = (self.spark.read.schema(VERSIONS.struct()).parquet(*paths)
                   .withColumn("bucket", _bucket()))
        return fresh.unionByName(written)

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Log a micro-batch's changes and rewrite the name buckets it touches."""
        self.commits(before=batch_id)
        log_dir = f"{self.state_dir}/changes"
        _write_buckets(batch, f"{log_dir}/batch={batch_id}")
        # At most LOG_BUCKETS values reach the driver.
        touched = [r["bucket"] for r in batch.select(_bucket().alias("bucket")).distinct().collect()]
        if not touched:
            return
        log = (self.spark.read.schema(CHANGES_SCHEMA + ", batch bigint, bucket int").parquet(log_dir)
               .where((F.col("batch") <= batch_id) & F.col("bucket").isin(touched))
               .drop("batch", "bucket"))
        names = batch.select("product_name").distinct()
        top = self._top()
        start_state = self.initial.drop("bucket").join(names, "product_name", "left_semi")
        rebuilt = apply_price_changes(start_state, log.join(names, "product_name", "left_semi"),
                                      key_start=top)
        kept = self.current(touched).drop("bucket").join(names, "product_name", "left_anti")
        run_dir = f"{self.state_dir}/dim/run={batch_id}"
        _write_buckets(kept.unionByName(rebuilt.select(*VERSIONS.names)), run_dir)
        summary = (self.spark.read.schema("product_scd_id bigint, bucket int").parquet(run_dir)
                   .groupBy("bucket").agg(F.max("product_scd_id").alias("top")).collect())
        new_top = max([top] + [int(r["top"]) for r in summary])
        # Buckets without products (only unknown names changed) keep the start state.
        records = [(batch_id, int(r["bucket"]), new_top) for r in summary]
        (self.spark.createDataFrame(records, "run int, bucket int, top bigint").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.state_dir}/_commits/entry={batch_id}"))
        self.commits().extend(records)

    def start(self, input_dir: str, checkpoint: str, trigger_once: bool = True,
              max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Start (or resume) applying the changes arriving in ``input_dir``."""
        changes = read_folder(self.spark, input_dir, CHANGES_SCHEMA, max_files_per_trigger)
        writer = changes.writeStream.outputMode("append").foreachBatch(self.on_batch)
        return start(writer, checkpoint, trigger_once)

    def versions(self) -> DataFrame:
        """Every version of the current dimension."""
        return self.current().select("product_scd_id", "product_id", "product_name",
                                     "product_description", "price", "start_date", "end_date",
                                     "current_flag")


def _bucket():
    """The name bucket of a row (log and snapshot share it)."""
    return F.pmod(F.xxhash64("product_name"), F.lit(LOG_BUCKETS)).cast("int")


def _write_buckets(rows: DataFrame, folder: str) -> None:
    """Write rows by name bucket, each bucket by one task unless it is large.

    Otherwise every task would leave a small file in every bucket, and writing,
    listing and reading them back would take longer than the rows themselves.
    """
    (rows.withColumn("bucket", _bucket()).hint("rebalance", F.col("bucket"))
     .write.partitionBy("bucket").mode("overwrite").parquet(folder))
