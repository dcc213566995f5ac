"""Benchmark decontamination over a distributed positional inverted index.

The index stores, for every block of documents, the postings of all its words:
the places at which each word stands. A search for a phrase starts from the
list of its rarest word in the block, shifts it by the word's offset and
intersects it with the shifted lists of the others, from rare to frequent.
With a slop the same intersection accepts places near the expected ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gesso.llm.common import prepare, written

# A block of the index: its documents with the place of each one's first word,
# and its words, joined by spaces, with the end of each one's list in ``places``.
INDEX = ("doc_ids array<bigint>, n_words array<bigint>, starts array<bigint>, words binary, "
         "ends binary, places binary")
# Lower-cases A-Z and turns all other ASCII but digits and letters into spaces.
_WORD_BYTES = bytes(x + 32 if 65 <= x <= 90 else
                    x if x >= 128 or 48 <= x <= 57 or 97 <= x <= 122 else 32 for x in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Positional postings of every word of every document, written once to the shared folder.

    Documents do not leave their partition; a block is one batch of rows. A
    null text has no words.
    """
    prepare(docs.sparkSession)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [words_of(x) for x in batch["text"].to_pylist()]
            sizes = np.array([len(x) for x in split], np.int64)
            # One free place after each document, so that no phrase spans two.
            starts = np.cumsum(np.append(0, sizes[:-1] + 1))
            words = [x for one in split for x in one]
            place = np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes)
            numbers = defaultdict()
            numbers.default_factory = numbers.__len__  # a new word takes the next number
            at = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
            # Word number and place in one integer sort faster than an order of the words.
            postings = np.sort(at << 32 | place)
            ends = np.cumsum(np.bincount(at, minlength=len(numbers)))
            yield pa.RecordBatch.from_pylist([{
                "doc_ids": batch["doc_id"].to_pylist(), "n_words": sizes.tolist(),
                "starts": starts.tolist(), "words": b" ".join(numbers), "ends": ends.astype("<u4").tobytes(),
                "places": (postings & 0xFFFFFFFF).astype("<u4").tobytes()}], schema=ARROW_INDEX)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return written(rows.mapInArrow(blocks, INDEX), "word-index")


ARROW_INDEX = pa.schema([("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int64())),
                         ("starts", pa.list_(pa.int64())), ("words", pa.binary()),
                         ("ends", pa.binary()), ("places", pa.binary())])


def near(places: np.ndarray, wanted: np.ndarray, slop: int) -> np.ndarray:
    """Which of the wanted places has one of the sorted places within ``slop``."""
    after = np.minimum(np.searchsorted(places, wanted - slop), len(places) - 1)
    return np.abs(places[after] - wanted) <= slop


def phrase_starts(lists: list[np.ndarray], slop: int = 0) -> np.ndarray:
    """Where the words with these posting lists follow one another, found from the rarest on."""
    order = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    found = lists[order[0]] - order[0]
    for i in order[1:]:
        if not len(found):
            break
        found = found[near(lists[i], found + i, slop)]
    return found


def item_blocks(items: DataFrame, max_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The query items in blocks of about ``max_words`` words, read one after another."""
    block, size = [], 0
    for item, text in items.toLocalIterator():
        words = words_of(text)
        if words:
            block.append((item, words))
            size += len(words)
        if size >= max_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def phrase_matches(index: DataFrame, items: DataFrame, item_id: str = "item_id",
                   text: str = "text", window: int = 13, slop: int = 0,
                   max_words: int = 500_000) -> DataFrame:
    """Documents that contain a window of consecutive words of an item.

    An item shorter than the window is one window; one without words has none.
    Returns (doc_id, item_id, runs) with the runs of document words (start,
    end) that lie inside occurrences. With a ``slop`` every word may stand
    that many places from where the phrase has it, and a run covers the
    phrase's length. The items are sent to the index in blocks of
    ``max_words``, each block searched in all documents.
    """
    prepare(index.sparkSession)
    rows = items.select(F.col(item_id).cast("string"), F.col(text))
    found = None
    for block in item_blocks(rows, max_words):
        part = index.mapInArrow(_searcher(block, window, slop), MATCHES)
        found = part if found is None else found.union(part)
    if found is None:
        return index.sparkSession.createDataFrame([], MATCHES)
    return found


MATCHES = "doc_id bigint, item_id string, runs array<struct<start: bigint, end: bigint>>"
ARROW_MATCHES = pa.schema([("doc_id", pa.int64()), ("item_id", pa.string()),
                           ("runs", pa.list_(pa.struct([("start", pa.int64()),
                                                        ("end", pa.int64())])))])


def _searcher(items: list[tuple[str | None, list[bytes]]], window: int, slop: int):
    vocabulary = list(dict.fromkeys(x for _, words in items for x in words))
    number = {x: i for i, x in enumerate(vocabulary)}
    coded = [(item, np.array([number[x] for x in words])) for item, words in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                out += _search_block(row, vocabulary, coded, window, slop)
            yield pa.RecordBatch.from_pylist(out, schema=ARROW_MATCHES)

    return search


def _search_block(row: dict, vocabulary: list[bytes], items: list, window: int, slop: int) -> list:
    ends, places = np.frombuffer(row["ends"], "<u4"), np.frombuffer(row["places"], "<u4")
    listed = {x: i for i, x in enumerate(row["words"].split(b" "))} if len(ends) else {}
    at = [listed.get(x, -1) for x in vocabulary]
    lists = [places[ends[i - 1] if i else 0:ends[i]].astype(np.int64) if i >= 0 else None for i in at]
    present = np.array(at) >= 0
    doc_starts = np.array(row["starts"])
    out = []
    for item, words in items:
        length = min(window, len(words))
        here = np.append(0, np.cumsum(present[words]))
        hits = []
        for start in np.flatnonzero(here[length:] - here[:-length] == length):
            hits.append(phrase_starts([lists[x] for x in words[start:start + length]], slop))
        hits = np.unique(np.concatenate(hits)) if hits else np.zeros(0, np.int64)
        if not len(hits):
            continue
        doc = np.searchsorted(doc_starts, np.maximum(hits, 0), "right") - 1
        size = np.array(row["n_words"])[doc]
        inside = (hits >= doc_starts[doc]) & (hits + length <= doc_starts[doc] + size) if not slop \
            else np.full(len(hits), True)
        hits, doc = hits[inside], doc[inside]
        for one in np.unique(doc):
            first = hits[doc == one] - doc_starts[one]
            new = np.flatnonzero(np.append(True, np.diff(first) > length))
            last = np.append(new[1:], len(first)) - 1
            out.append({"doc_id": row["doc_ids"][one], "item_id": item, "runs": [
                {"start": max(0, int(first[a])),
                 "end": min(int(first[b]) + length, row["n_words"][one])}
                for a, b in zip(new, last)]})
    return out


def contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Per document: words, words inside any occurrence, the items found and the verdict.

    A document is contaminated if at least a twentieth of its words are hit.
    """
    covered = F.expr("aggregate(array_sort(flatten(collect_list(runs))), "
                     "struct(0L as n, 0L as upto), (a, r) -> struct("
                     "a.n + greatest(0L, r.end - greatest(r.start, a.upto)) as n, "
                     "greatest(a.upto, r.end) as upto), a -> a.n)")
    hits = matches.groupBy("doc_id").agg(
        covered.alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    docs = index.select(F.explode(F.arrays_zip("doc_ids", "n_words")).alias("d")) \
        .select(F.col("d.doc_ids").alias("doc_id"), F.col("d.n_words").alias("n_words"))
    hit = F.coalesce("n_hit", F.lit(0))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return docs.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", hit.cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"))


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    index = build_index(docs)
    return contamination(index, phrase_matches(index, items))


def find_contamination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold every document against all windows of 13 words of the benchmark items."""
    return find_contamination(spark.read.parquet(f"{source_dir}/documents.parquet"),
                              spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    bad = find_contamination(docs, items).where("contaminated").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)
