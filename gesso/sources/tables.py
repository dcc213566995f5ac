"""Source extracts, snapshots and all-or-nothing appends.

A *source folder* holds one Parquet table per name (``<root>/<name>.parquet``).
A *snapshot* is a set of tables written together to a fresh folder, after
every check passed. A *committed store* lets a table grow by appends that are
all-or-nothing: each append writes its own ``run=<id>`` folder and then a
commit record; readers see only committed runs, so a run that stopped half
way leaves no trace and can simply be repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gesso.schema import TableSpec
from gesso.session import run_concurrently


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``, with a declared schema if one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def count_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each table, repeats counted, in one action."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def id_range_predicates(low: int, high: int, column: str, partitions: int) -> list[str]:
    """Predicates splitting ``[low, high]`` into contiguous id ranges.

    The first range is open below and also takes null ids, the last is open
    above, so rows outside estimated bounds are still read exactly once.
    """
    partitions = max(1, min(partitions, high - low + 1))
    stride = (high - low + 1) / partitions
    bounds = [low + int(round(stride * i)) for i in range(1, partitions)]
    if not bounds:
        return ["1 = 1"]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def read_id_ranges(load: Callable[[], DataFrame], column: str, partitions: int) -> DataFrame:
    """Read a table as ``partitions`` concurrent contiguous id-range scans.

    ``load`` opens the table; each range is pushed down to the scan (Parquet
    row-group statistics, or a JDBC ``WHERE``), and the union reads every row
    exactly once, repeats included.
    """
    table = load()
    bounds = table.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if bounds["lo"] is None:
        return table
    preds = id_range_predicates(int(bounds["lo"]), int(bounds["hi"]), column, partitions)
    out = load().where(preds[0])
    for p in preds[1:]:
        out = out.unionByName(load().where(p))
    return out


def read_jdbc_id_ranges(spark: SparkSession, url: str, table: str, column: str,
                        partitions: int, properties: Mapping[str, str]) -> DataFrame:
    """Read a database table over JDBC in ``partitions`` parallel id ranges.

    Each executor task opens its own connection and reads one range; the
    bounds come from the table itself.
    """
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi "
                             f"FROM {table}) b", properties=dict(properties)).first()
    if bounds[0] is None:
        return spark.read.jdbc(url, table, properties=dict(properties))
    lo, hi = int(bounds[0]), int(bounds[1])
    return spark.read.jdbc(url, table, predicates=id_range_predicates(lo, hi, column, partitions),
                           properties=dict(properties))


def write_snapshot(tables: Mapping[str, DataFrame], root: str) -> None:
    """Write each table to ``<root>/<name>`` (concurrently); the folders must be new."""
    run_concurrently([
        lambda name=name, df=df: df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{name}")
        for name, df in tables.items()])


def read_snapshot(spark: SparkSession, root: str, specs: Iterable[TableSpec]) -> dict[str, DataFrame]:
    """Read tables written by ``write_snapshot`` with their declared schemas."""
    return {s.name: spark.read.schema(s.struct()).parquet(f"{root.rstrip('/')}/{s.name}")
            for s in specs}


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


# What a run was asked for and how many rows each source table had when it began.
RUN = "run string, tables array<string>, source_rows map<string, bigint>"
# A commit record; ``replaced_by`` names the run whose snapshot took this run's place.
COMMIT = "table string, run string, replaced_by string"


class CommittedStore:
    """Tables that change by all-or-nothing commits, one folder per run.

    An append adds a run's rows to those of earlier runs; a replacement puts a
    new snapshot in their place and leaves their folders as they are.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: set[tuple[str, str]] | None = None
        self._replaced: dict[tuple[str, str], str] = {}

    def _records(self, schema: str, folder: str) -> list[Row]:
        """Small records of the store; none if nothing has been written yet."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{folder}").collect()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return []

    def begin_run(self, run_id: str, tables: Iterable[str], source_rows: Mapping[str, int]) -> None:
        """Record what a run is going to load, before it loads anything."""
        record = [(run_id, sorted(tables), dict(source_rows))]
        self.spark.createDataFrame(record, RUN).coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/_runs/entry={run_id}")

    def runs(self) -> list[Row]:
        """Records of all runs begun: run, tables and source_rows."""
        return self._records(RUN, "_runs")

    def commits(self) -> set[tuple[str, str]]:
        """All (table, run) commit records, read once per store object.

        One writer is assumed: later commits come from ``append`` on this
        object, which records them here as well.
        """
        if self._known is None:
            rows = self._records(COMMIT, "_commits")
            self._known = {(r["table"], r["run"]) for r in rows}
            self._replaced = {(r["table"], r["run"]): r["replaced_by"] for r in rows
                              if r["replaced_by"] is not None}
        return self._known

    def replacements(self) -> set[str]:
        """Ids of the runs that replaced a table."""
        self.commits()
        return set(self._replaced.values())

    def current_runs(self, name: str) -> list[str]:
        """Ids of the committed runs whose rows make up the table today."""
        return [r for r in self.committed_runs(name) if (name, r) not in self._replaced]

    def committed_runs(self, name: str) -> list[str]:
        """Run ids whose append to ``name`` completed (a short list)."""
        return sorted(run for table, run in self.commits() if table == name)

    def is_committed(self, name: str, run_id: str) -> bool:
        """Whether ``run_id``'s append to ``name`` completed."""
        return run_id in self.committed_runs(name)

    def read(self, spec: TableSpec) -> DataFrame:
        """The committed rows of a table (empty with the spec's schema if none).

        The limit tells the optimizer that there are none, so that a first load is not
        shuffled to be compared with them.
        """
        runs = self.current_runs(spec.name)
        if not runs:
            return self.spark.createDataFrame([], spec.struct()).limit(0)
        paths = [f"{self.root}/{spec.name}/run={r}" for r in runs]
        return self.spark.read.schema(spec.struct()).parquet(*paths).select(*spec.names)

    def append(self, spec: TableSpec, df: DataFrame, run_id: str,
               check: Callable[[DataFrame], None] | None = None) -> None:
        """Write the rows for ``run_id`` and then commit them.

        Rewriting the same run replaces a partial earlier attempt, so a rerun
        after a failure neither loses nor doubles rows. ``check`` gets the written
        rows before the commit; if it fails, no reader ever sees them.
        """
        self._commit(spec, df, run_id, [], check)

    def replace(self, spec: TableSpec, df: DataFrame, run_id: str) -> None:
        """Write ``df`` as the whole table and then commit it in place of all earlier runs.

        ``df`` may read the table itself: no file of an earlier run is touched.
        """
        self._commit(spec, df, run_id, [r for r in self.current_runs(spec.name) if r != run_id])

    def _commit(self, spec: TableSpec, df: DataFrame, run_id: str, replaced: list[str],
                check: Callable[[DataFrame], None] | None = None) -> None:
        path = f"{self.root}/{spec.name}/run={run_id}"
        df.select(*spec.names).write.mode("overwrite").parquet(path)
        if check is not None:
            check(self.spark.read.schema(spec.struct()).parquet(path))
        records = [(spec.name, run_id, None)] + [(spec.name, r, run_id) for r in replaced]
        self.spark.createDataFrame(records, COMMIT).coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/_commits/entry={spec.name}.{run_id}")
        self.commits().add((spec.name, run_id))
        self._replaced.update({(spec.name, r): run_id for r in replaced})
