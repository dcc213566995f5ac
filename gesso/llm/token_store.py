"""Directly addressable token ids: any token of the corpus by one lookup per chunk level.

Ids are split into chunks of eight bits. Level 0 holds the lowest chunk of
every id; a continuation bitmap marks the ids that go on, whose next chunks
form level 1, and so on. A rank directory counts the bitmap's ones before
every 512 bits, so the place of an id's next chunk follows from its place in
the level below. No block has to be decoded to read one token.

The format is a folder of Parquet files. A row is one block of consecutive
documents: ``part``, the file's place in the order; ``before``, the ids of the
part's earlier blocks; ``n_tokens``; ``doc_ids``; ``ends`` (ids up to the end
of each document); ``levels``, for each level its ``chunks``, ``more`` and
``ranks`` as little-endian bytes.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gesso.llm.common import prepare, remembered
from gesso.llm.tokens import TokenEncoder, read_vocabulary
from gesso.session import run_dir

RANK_BITS = 512
LEVEL = "struct<chunks: binary, more: binary, ranks: binary>"
BLOCK = ("part int, before bigint, n_tokens bigint, doc_ids array<bigint>, ends array<bigint>, "
         f"levels array<{LEVEL}>")


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Split ids into chunk levels with their bitmaps and rank directories."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint32) \
            if len(more) else np.zeros(0, np.uint32)
        ranks = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype("<u4") if len(ones) else ones
        levels.append({"chunks": (rest & 0xFF).astype(np.uint8).tobytes(), "more": bits.tobytes(),
                       "ranks": ranks.tobytes()})
        rest = rest[more] >> np.uint32(8)
        if not len(rest):
            return levels


def token_at(levels: list, place: int) -> int:
    """One token of a block by its place, reading one chunk and one rank per level."""
    value = shift = 0
    for level in levels:
        value |= level["chunks"][place] << shift
        if not level["more"][place >> 3] >> (place & 7) & 1:
            return value
        start = place // RANK_BITS
        before = int.from_bytes(level["ranks"][4 * start:4 * start + 4], "little")
        within = int.from_bytes(level["more"][start * RANK_BITS // 8:(place >> 3) + 1], "little")
        within &= (1 << (place - start * RANK_BITS)) - 1
        place, shift = before + within.bit_count(), shift + 8
    raise ValueError("the last level has a continuation")


def from_levels(levels: list) -> np.ndarray:
    """All ids of a block."""
    above = np.zeros(0, np.uint32)
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(ids),
                             bitorder="little").astype(bool)
        ids[more] |= above << np.uint32(8)
        above = ids
    return above


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int | None = None,
                 doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts in ascending id order as addressable blocks.

    A null text has no ids but ``end_id``, which closes each document. Rows
    with a null id are documents of their own and come first; rows of equal id
    keep together in any order.
    """
    prepare(docs.sparkSession)
    spec, key = read_vocabulary(vocabulary), f"encode-{uuid.uuid4().hex}"
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = remembered(key, lambda: TokenEncoder(spec))
        before = 0
        for batch in batches:
            coded = [encoder.encode(x) + end for x in batch["text"].to_pylist()]
            ends = np.cumsum([len(x) // 4 for x in coded])
            row = {"part": batch["part"][0].as_py(), "before": before, "n_tokens": int(ends[-1]),
                   "doc_ids": batch["doc_id"].to_pylist(), "ends": ends.tolist(),
                   "levels": to_levels(np.frombuffer(b"".join(coded), "<u4"))}
            before += row["n_tokens"]
            yield pa.RecordBatch.from_pylist([row], schema=ARROW_BLOCK)

    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    ordered.mapInArrow(blocks, BLOCK).write.parquet(path)


ARROW_BLOCK = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
    ("levels", pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()),
                                   ("ranks", pa.binary())])))])


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks with ``base``, the number of ids in all blocks before each.

    One row per part carries the running sum, from a scan of the counts alone;
    as there are no more parts than write tasks, those rows are broadcast.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first")))
    return (blocks.join(F.broadcast(parts), "part")
            .withColumn("base", F.col("first") + F.col("before")).drop("first"))


def tokens_at(blocks: DataFrame, places: DataFrame, place: str = "place") -> DataFrame:
    """Look up single tokens by their place in the whole corpus: (place, token).

    Places and blocks meet on pages of equally many ids, so the join is on
    equality; places outside the corpus give no row.
    """
    page = 1 << 20
    spans = blocks.select("levels", "base", "n_tokens", F.explode(F.sequence(
        F.expr(f"base div {page}"), F.expr(f"(base + n_tokens - 1) div {page}"))).alias("page"))
    wanted = places.select(F.col(place).cast("long").alias("place")) \
        .withColumn("page", F.expr(f"place div {page}"))

    @F.arrow_udf("long")
    def looked_up(levels: pa.Array, within: pa.Array) -> pa.Array:
        return pa.array([token_at(x, i) for x, i in
                         zip(levels.to_pylist(), within.to_pylist(), strict=True)], pa.int64())

    return (wanted.join(spans, "page")
            .where((F.col("place") >= F.col("base"))
                   & (F.col("place") < F.col("base") + F.col("n_tokens")))
            .select("place", looked_up("levels", F.col("place") - F.col("base")).alias("token")))


def read_documents(blocks: DataFrame) -> DataFrame:
    """Every stored document: (doc_id, start, n_tokens, ids_crc32), from the stored blocks alone."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_levels(row["levels"]).astype("<u4").tobytes()
                ends = np.array(row["ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["base"]),
                     pa.array(ends - starts),
                     pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, ends)],
                              pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.select("doc_ids", "ends", "levels", "base").mapInArrow(
        summed, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def store_tokens_job(spark: SparkSession, source_dir: str, path: str | None = None,
                     vocabulary: str | None = None, end_id: int = 1) -> DataFrame:
    """Write all documents as addressable token ids and report every document as read back."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = path or run_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), path, vocabulary, end_id)
    return read_documents(read_blocks(spark, path))
