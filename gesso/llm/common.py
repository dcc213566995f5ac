"""Helpers shared by the text operators: folds, written tables, per-worker word memories."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gesso.session import run_dir

ROWS_PER_BATCH = 1000
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare(spark: SparkSession) -> None:
    """Keep the batches sent to Python workers small, so that long texts fit their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder once and read it back.

    Later steps then read only the columns they need, and a lost executor
    costs no recomputation of what came before. Nothing reads the shuffle files of
    the write again, so Spark deletes them at its end instead of whenever the driver
    next collects garbage.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, label)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """A name for a passing column that no column of the table has."""
    taken = {x.lower() for x in df.columns}
    while name in taken:
        name += "_"
    return name


_MEMORY: dict[str, Any] = {}


def remembered(key: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returned in this Python worker for ``key``; only the latest key is kept.

    Spark reuses workers between tasks, so a word costs its computation once
    per worker and not once per task. Idle workers keep what they hold, so it
    has to be small.
    """
    if key not in _MEMORY:
        _MEMORY.clear()
        _MEMORY[key] = make()
    return _MEMORY[key]


class Memory(dict):
    """A function's values for the first ``limit`` distinct arguments; others are computed anew.

    Frequent words come early, so a bounded memory answers for nearly all.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int = 200_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key: Any) -> Any:
        value = self.compute(key)
        if len(self) < self.limit:
            self[key] = value
        return value


class WordTable(Memory):
    """A row of numbers for every distinct word, so that a text becomes an index into ``rows``.

    Words beyond the limit take rows behind the others, which ``index`` reuses
    for the next text.
    """

    def __init__(self, compute: Callable[[Any], Any], width: int, dtype: Any = np.float32,
                 limit: int = 200_000):
        super().__init__(compute, limit)
        self.rows = np.zeros((4096, width), dtype)
        self.extra = 0

    def __missing__(self, word: Any) -> int:
        row = len(self) + self.extra
        if row == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[row] = self.compute(word)
        if len(self) < self.limit:
            self[word] = row
        else:
            self.extra += 1
        return row

    def index(self, words: list) -> np.ndarray:
        """Row numbers of a text's words, valid until the next call."""
        self.extra = 0
        return np.fromiter(map(self.__getitem__, words), np.intp, len(words))
