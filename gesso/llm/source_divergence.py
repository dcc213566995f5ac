"""Audit of how far the sources of each language differ in the terms they use.

Every term of a language is a row of counts, one for each source that uses it.
Most terms share their row with many others, and longer rows share their
beginnings, so the rows go into a frequent-pattern tree: sources in a fixed
order, the busiest first, and at every node the number of terms that pass it.
A pair of sources then needs one correction for each node and ancestor instead
of one for each term. All arithmetic is on whole numbers and exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gesso.llm.common import prepare, written

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000

# Bytes of a term: letters, A to Z in lower case, and everything beyond ASCII.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32
                for b in range(256))
COUNTED = "lang string, source string, term binary, n bigint, docs bigint"
CORRECTION = "lang string, a int, b int, value bigint"


def _count_terms(batches: Iterator[pa.RecordBatch], limit: int = 300_000) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed in bounded memory."""
    def counted() -> pa.RecordBatch:
        rows = [(*group, term, n, docs[group][term])
                for group, found in terms.items() for term, n in found.items()]
        lang, source, term, n, in_docs = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()),
             pa.array(n, pa.int64()), pa.array(in_docs, pa.int64())],
            names=["lang", "source", "term", "n", "docs"])

    terms, docs = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        for lang, source, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            words = text.translate(LETTERS).split()
            if words:
                terms[lang, source].update(words)
                docs[lang, source].update(set(words))
        if sum(map(len, terms.values())) > limit:
            yield counted()
            terms, docs = defaultdict(Counter), defaultdict(Counter)
    if terms:
        yield counted()


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far share p lies from share q, for q: the floor of (p - q)^2 / q."""
    return (p - q) * (p - q) // q


def _divergence(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div {q}"


def _share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term, in parts of SCALE; null where a language keeps no term."""
    return F.expr(f"1 + (cast({SCALE} as decimal(10, 0)) * cast({n} + 1 as decimal(19, 0)))"
                  f" div nullif(cast({total} + {terms} as decimal(19, 0)), 0)")


def pair_corrections(lang: np.ndarray, sizes: np.ndarray, terms: np.ndarray, source: np.ndarray,
                     share: np.ndarray, zero: np.ndarray, most: int = 1 << 20
                     ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Corrections of source pairs from a tree of sorted rows.

    Row r has ``sizes[r]`` entries in the flat arrays ``source``, ``share`` and
    ``zero`` (the share if the count were 0) and stands for ``terms[r]`` terms.
    A pair's correction is what both counts together add to the two sources'
    separate effects. Yields (lang, a, b, value) with one row a pair, from at
    most about ``most`` combinations of a node and an ancestor at a time.
    """
    start = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(sizes)), sizes)
    depth = np.arange(len(row)) - start[row]
    # An entry continues the node above it while all entries up to it are the same.
    above = np.maximum(start[row - 1] + depth, 0) if len(row) else row
    same = (row > 0) & (lang[row] == lang[row - 1]) & (depth < sizes[row - 1])
    above = np.where(same, above, 0)
    same &= (source == source[above]) & (share == share[above])
    breaks = np.cumsum(~same)
    shared = same & (breaks == np.where(start[row] > 0, breaks[start[row] - 1], 0))
    # By depth and row the entries of a node are neighbours; its terms are theirs together.
    order = np.lexsort((row, depth))
    first = np.flatnonzero(~shared[order])
    node = order[first]
    passing = np.add.reduceat(terms[row[order]], first) if len(first) else terms[:0]

    ancestors = depth[node]
    node, passing, ancestors = (x[ancestors > 0] for x in (node, passing, ancestors))
    ends = np.cumsum(ancestors)
    at = 0
    while at < len(node):
        to = max(int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")), at + 1)
        n = ancestors[at:to]
        lower = np.repeat(node[at:to], n)
        upper = start[row[lower]] + np.arange(len(lower)) - np.repeat(np.cumsum(n) - n, n)
        weight = np.repeat(passing[at:to], n)
        both = [weight * (divergence(share[x], share[y]) - divergence(share[x], zero[y])
                          - divergence(zero[x], share[y]) + divergence(zero[x], zero[y]))
                for x, y in ((upper, lower), (lower, upper))]
        key = [np.concatenate(x) for x in ((lang[row[lower]],) * 2, (source[upper], source[lower]),
                                           (source[lower], source[upper]))]
        value = np.concatenate(both)
        by = np.lexsort(key[::-1])
        key = [x[by] for x in key]
        new = np.flatnonzero(np.append(True, np.any([x[1:] != x[:-1] for x in key], axis=0)))
        yield key[0][new], key[1][new], key[2][new], np.add.reduceat(value[by], new)
        at = to


def _grow_trees(batches: Iterator[pa.RecordBatch], entries: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Build a tree from every stretch of sorted rows and return its pair corrections."""
    def corrections() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        lang = table["lang"].combine_chunks().dictionary_encode()
        counts = table["counts"].combine_chunks()
        flat = counts.flatten()
        found = pair_corrections(
            lang.indices.to_numpy(), counts.value_lengths().to_numpy().astype(np.int64),
            table["terms"].to_numpy(), *(flat.field(x).to_numpy() for x in ("id", "share", "zero")))
        for at, a, b, value in found:
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(at)), pa.array(a), pa.array(b), pa.array(value)],
                names=["lang", "a", "b", "value"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("counts").flatten())
        if size > entries:
            yield from corrections()
            held, size = [], 0
    if held:
        yield from corrections()


def compare_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                    top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergence of every two sources of a language, and each source's most telling terms.

    ``docs`` has text, lang and source; a null in any of them counts as an
    empty string, repeated rows count each, and other columns are ignored.
    Terms are stretches of letters and characters beyond ASCII; a language
    keeps those in at least ``least_documents`` of its documents. Returns lang,
    source, part, item, value and rank: in part ``pair`` all other sources of
    the language, in part ``term`` up to ``top_terms`` terms that the source
    uses more than its language does. Sources without terms take part in pairs;
    a language without kept terms has pairs of value 0. No documents, no rows.
    """
    prepare(docs.sparkSession)
    named = [F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("lang", "source")]
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    by_term = Window.partitionBy("lang", "term")
    counts = written(
        docs.select(*named, text).mapInArrow(_count_terms, COUNTED)
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumn("in_docs", F.sum("docs").over(by_term))
        .withColumn("lang_n", F.sum("n").over(by_term))
        .where(F.col("in_docs") >= least_documents).drop("docs", "in_docs"), "term-counts")

    # One row for each source of a language, numbered from the busiest.
    langs = (counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
             .groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("kept")))
    busiest = Window.partitionBy("lang").orderBy(F.desc("total"), "source")
    groups = written(
        docs.select(*named).distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0, ["total", "lang_total", "kept"])
        .withColumn("id", F.row_number().over(busiest))
        .withColumn("zero", _share("0", "total", "kept")), "sources")

    shares = (counts.join(groups, ["lang", "source"])
              .withColumn("share", _share("n", "total", "kept"))
              .withColumn("lang_share", _share("lang_n", "lang_total", "kept")))
    telling = (shares.where(F.col("share") > F.col("lang_share"))
               .select("lang", "source", F.lit("term").alias("part"),
                       F.col("term").cast("string").alias("item"),
                       F.expr(_divergence("share", "lang_share")).alias("value")))

    rows = (shares.groupBy("lang", "term")
            .agg(F.sort_array(F.collect_list(F.struct("id", "share", "zero"))).alias("counts"))
            .groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("terms")))
    together = (rows.where(F.size("counts") > 1).repartitionByRange("lang", "counts")
                .sortWithinPartitions("lang", "counts").mapInArrow(_grow_trees, CORRECTION))

    # What a source's own counts change against every other source's zero counts.
    own = shares.groupBy("lang", "id", "share", "zero").agg(F.count(F.lit(1)).alias("terms"))
    other = groups.select("lang", F.col("id").alias("other"), F.col("zero").alias("other_zero"))
    faced = own.join(other, "lang").where("id != other")
    alone = faced.select("lang", F.explode(F.array(
        F.struct(F.col("id").alias("a"), F.col("other").alias("b"), F.expr(
            f"terms * ({_divergence('share', 'other_zero')} - {_divergence('zero', 'other_zero')})")
            .alias("value")),
        F.struct(F.col("other").alias("a"), F.col("id").alias("b"), F.expr(
            f"terms * ({_divergence('other_zero', 'share')} - {_divergence('other_zero', 'zero')})")
            .alias("value")))).alias("x")).select("lang", "x.*")

    changes = (together.unionByName(alone).groupBy("lang", "a", "b")
               .agg(F.sum(F.col("value").cast("decimal(19, 0)")).alias("change")))
    pairs = (groups.select("lang", "source", "kept", "zero", F.col("id").alias("a"))
             .join(other.join(groups.select("lang", F.col("id").alias("other"),
                                            F.col("source").alias("item")), ["lang", "other"])
                   .withColumnRenamed("other", "b"), "lang").where("a != b")
             .join(changes, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.expr(
                 f"cast(coalesce(kept * ({_divergence('zero', 'other_zero')}), 0)"
                 " + coalesce(change, 0) as bigint)").alias("value")))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(ranked))
            .unionByName(telling.withColumn("rank", F.row_number().over(ranked))
                         .where(F.col("rank") <= top_terms)))


def compare_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of ``documents`` differ, by language."""
    return compare_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
