"""Packing of tokenised documents into sequences by swap-based local search.

Documents longer than a sequence are cut; every other piece stays whole. The
pieces are dealt into groups of bounded size, packed best-fit first, and then
improved: underfull bins exchange one piece for one, one for two, or hand one
over whenever that raises the sum of squared fills. Full bins get fuller and
sparse ones emptier until some are empty.
"""

from __future__ import annotations

import os
import uuid
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gesso.llm.common import prepare, remembered, written
from gesso.llm.tokens import TokenEncoder, read_vocabulary

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_pieces(docs: DataFrame, vocabulary: str, size: int, end_id: int | None = None,
               doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise every whole text, close it with ``end_id`` and cut what exceeds ``size`` tokens.

    A null text is empty; without ``end_id`` an empty text gives no piece.
    """
    prepare(docs.sparkSession)
    spec, key = read_vocabulary(vocabulary), f"pieces-{uuid.uuid4().hex}"
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = remembered(key, lambda: TokenEncoder(spec))
        for batch in batches:
            rows = []
            for one, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(),
                                 strict=True):
                ids = encoder.encode(text) + end
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append((one, k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3),
                                                strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")) \
        .mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Bins of piece numbers: each piece, longest first, goes where it leaves the least room."""
    bins, rooms, by_room = [], [], defaultdict(list)
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            k = by_room[room].pop()
            if not by_room[room]:
                del rooms[at]
            bins[k].append(int(i))
        else:
            room, k = size, len(bins)
            bins.append([int(i)])
        room -= length
        if room:
            if not by_room[room]:
                insort(rooms, room)
            by_room[room].append(k)
    return bins


def improve(bins: list[list[int]], lengths: np.ndarray, size: int) -> list[list[int]]:
    """Raise the sum of squared fills by moves and exchanges until none helps or none can.

    Bins are filled up from the fullest on. What a bin takes comes from the
    emptiest bins that have it: a piece for nothing, for one piece or for two.
    Every exchange raises the sum, which is bounded, so the search ends; it
    also ends once no fewer bins can hold the pieces.
    """
    least = -(-int(lengths.sum()) // size)
    fill = [int(lengths[b].sum()) for b in map(np.array, bins)]
    under = [k for k in range(len(bins)) if fill[k] < size]
    holders = defaultdict(set)  # of underfull bins, by length of piece
    for k in under:
        for i in bins[k]:
            holders[int(lengths[i])].add(k)
    known = sorted(holders)
    empty = 0

    def put(k: int, i: int) -> None:
        length = int(lengths[i])
        bins[k].append(i)
        fill[k] += length
        if length not in holders:
            insort(known, length)
        holders[length].add(k)

    def take(k: int, i: int) -> None:
        length = int(lengths[i])
        bins[k].remove(i)
        fill[k] -= length
        if not any(lengths[j] == length for j in bins[k]):
            holders[length].discard(k)
            if not holders[length]:
                del holders[length]
                known.remove(length)

    def exchange(k: int) -> bool:
        """The exchange that fills bin k most, if any raises the sum."""
        held = Counter(int(lengths[i]) for i in bins[k])
        own = sorted(held)
        gifts = [(0, ())] + [(x, (x,)) for x in own]
        gifts += [(x + y, (x, y)) for a, x in enumerate(own) for y in own[a + (held[x] == 1):]]
        room, best = size - fill[k], None
        for given, parts in gifts:
            at = bisect_left(known, given + room + 1) - 1
            while at >= 0 and known[at] > given and (best is None or known[at] - given > best[0]):
                gain = known[at] - given
                others = [b for b in holders[known[at]] if b != k and fill[k] - fill[b] + gain > 0]
                if others:
                    best = (gain, known[at], parts, min(others, key=lambda b: (fill[b], b)))
                    break
                at -= 1
        if best is None:
            return False
        _, wanted, parts, other = best
        taken = next(i for i in bins[other] if lengths[i] == wanted)
        given = []
        for x in parts:
            given.append(next(i for i in bins[k] if lengths[i] == x and i not in given))
        take(other, taken)
        for i in given:
            take(k, i)
            put(other, i)
        put(k, taken)
        return True

    moved = True
    while moved and len(bins) - empty > least:
        moved = False
        for k in sorted((k for k in under if bins[k]), key=lambda k: (-fill[k], k)):
            while bins[k] and fill[k] < size and exchange(k):
                moved = True
        empty = sum(not b for b in bins)
    return [b for b in bins if b]


def pack(pieces: DataFrame, size: int, group_rows: int = 16_384) -> DataFrame:
    """Add ``sequence_id`` and the gapless ``offset`` of every piece in its sequence.

    Pieces are packed in groups of about ``group_rows``, so no task holds
    more. The sequences that are not full are then taken apart and packed again
    in fewer groups, until one group holds them all or they no longer get fewer.
    Whole pieces of ``size`` tokens are sequences of their own.
    """
    groups = max(1, -(-pieces.count() // group_rows))
    found = _pack_groups(pieces, size, groups, 0)
    done = []
    while groups > 1:
        found = written(found, "packed")
        full = found.groupBy("sequence_id").agg(F.sum("length").alias("n")).where(F.col("n") == size)
        rest = found.join(full, "sequence_id", "left_anti")
        n = rest.count()
        fewer = max(1, -(-n // group_rows))
        if not n or fewer >= groups:
            break
        done.append(found.join(full, "sequence_id", "left_semi").select(found.columns))
        first = found.agg(F.max("sequence_id")).first()[0] + 1
        groups = fewer
        found = _pack_groups(rest.select(pieces.columns), size, groups, first)
    for one in done:
        found = found.union(one)
    return found


def _pack_groups(pieces: DataFrame, size: int, groups: int, first: int) -> DataFrame:
    """Pack each of so many hash groups by itself; sequences are numbered from ``first``."""
    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "start", "ids_crc32"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins = improve(best_fit(lengths, size), lengths, size)
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for k, members in enumerate(bins):
            sequence[members] = first + k * groups + key[0]
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        return rows.drop(columns="group").assign(sequence_id=sequence, offset=offset)

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("group")
    return pieces.select("*", group).groupBy("group").applyInPandas(
        packed, PIECES + ", sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    return pack(written(cut_pieces(docs, vocabulary, size, end_id), "pieces"), size)


def pack_documents_job(spark: SparkSession, source_dir: str, vocabulary: str | None = None
                       ) -> DataFrame:
    """Pack all documents into as few sequences of 4096 tokens as the search finds."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), vocabulary)
