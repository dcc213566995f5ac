"""Session settings and the shared folder jobs write intermediate tables to.

Jobs cut long lineages by writing intermediate tables, and write their snapshots,
below the folder the cluster names in ``spark.checkpoint.dir``, a shared file
system every executor can reach. Only a local session without that setting
gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast of sides
# measured small, coalescing of small shuffle partitions, splitting of skewed
# join partitions), ANSI casts that fail loudly, and UTC wall clock.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "gesso",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only if unset.

    On a cluster the folder must be configured (``spark.checkpoint.dir``); a
    machine-local folder would vanish with the executor that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) that all executors can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gesso-checkpoints-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one run's written tables."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


_STORED: ContextVar[list[str] | None] = ContextVar("stored", default=None)


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder now and read it back.

    Its columns are compressed and later steps read only those they need, which a
    checkpoint of whole rows does not allow; the rows are also computed once, not
    twice. Partitions are not kept. A job that runs under ``releasing`` drops the
    files at its end.
    """
    path = run_dir(df.sparkSession, "stored")
    made = _STORED.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint a table now, for steps that depend on its partitions and their order."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def releasing(spark: SparkSession) -> Iterator[None]:
    """Own the tables stored inside the block and delete their files when it ends.

    For jobs that write their results: nothing computed inside may be read
    afterwards except from where it was written. Tables stored by other jobs in
    the same session stay.
    """
    made: list[str] = []
    token = _STORED.set(made)
    try:
        yield
    finally:
        _STORED.reset(token)
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run_concurrently(tasks, max_workers: int = 4) -> list:
    """Run independent Spark actions from several threads and return their results.

    Spark schedules jobs submitted from different threads side by side, so
    small independent jobs (a dimension's keys, a table's write) share the
    cluster instead of queueing. The first error is raised once all finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(copy_context().run, t) for t in tasks]
    return [f.result() for f in futures]
