"""Near-duplicate groups by MinHash with tensored banding.

A text's distinct word shingles are hashed into two small collections of band
values. The key of table (i, j) joins value i of the first collection with
value j of the second, so 10 + 10 band values serve 100 tables: the number of
minhashes grows with the square root of the number of tables.

Texts with equal shingle sets are one record from the start. In every table
bucket the records are first compared with a few of its most connected members,
which joins most groups. Records in buckets that still hold several groups are
then matched on their rarest shingles. Copies of one text share most shingles, but
two of them that are similar while neither is similar to that text also share
rare ones, so a large group costs few comparisons and no similar pair is missed.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from gesso.llm.common import WordTable, prepare, remembered, written
from gesso.operators.graph import connected_components

VALUES = 10     # band values in each of the two collections
ROWS = 3        # minhashes in a band value
HASHES = 2 * VALUES * ROWS
HUBS = 6        # members of a bucket that the others are compared with first
PERCENT = 85

SETS = ("doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, "
        "first array<bigint>, second array<bigint>, signature binary, shingles binary")
ARROW_SETS = pa.schema([
    ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("print_a", pa.int64()),
    ("print_b", pa.int64()), ("first", pa.list_(pa.int64())), ("second", pa.list_(pa.int64())),
    ("signature", pa.binary()), ("shingles", pa.binary())])

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_SCALES = np.random.default_rng(5).integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(6).integers(0, 1 << 32, HASHES, np.uint32)


def shingle_hashes(text: str | None, words: WordTable, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, or of the whole text if it is shorter.

    A-Z count as lower case; words are what stands between ASCII white space.
    """
    split = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(split) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(split), len(split))] if split else [],
                        np.uint64)
    at = words.index(split)  # may enlarge the rows
    codes = words.rows[at, 0]
    n = len(split) - size + 1
    hashes = np.zeros(n, np.uint64)
    for i in range(size):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _MIX[0] + codes[i:i + n] * _MIX[1]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX[2]
    return np.unique(hashes ^ (hashes >> np.uint64(29)))


def minhashes(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set, a block at a time."""
    low = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    own = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(own), 2048):
        part = own[at:at + 2048] * _SCALES[:, None]
        part ^= part >> np.uint32(15)
        part *= np.uint32(0x2C1B3C6D)
        np.minimum(low, (part ^ _SHIFTS[:, None]).min(axis=1), out=low)
    return low


def _set_row(doc_id: int, hashes: np.ndarray) -> dict:
    low = minhashes(hashes)
    bands = low.reshape(-1, ROWS).astype(np.uint64)
    values = ((bands[:, 0] * _MIX[0] + bands[:, 1]) * _MIX[1] + bands[:, 2]) * _MIX[2]
    values = values.view(np.int64).tolist()
    return {"doc_id": doc_id, "n_shingles": len(hashes),
            "print_a": int(np.bitwise_xor.reduce(hashes * _MIX[1]).view(np.int64)),
            "print_b": int(hashes.sum(dtype=np.uint64).view(np.int64)),
            "first": values[:VALUES], "second": values[VALUES:],
            "signature": (low >> np.uint32(7)).astype(np.uint8).tobytes(),
            "shingles": np.unique((hashes >> np.uint64(16)).astype("<u4")).tobytes()}


def shingle_sets(docs: DataFrame, size: int, doc_id: str = "doc_id", text: str = "text"
                 ) -> DataFrame:
    """Each document's set size, fingerprint, band values, signature and full set, written once."""
    prepare(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = remembered("shingle words", lambda: WordTable(xxhash.xxh64_intdigest, 1, np.uint64))
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_set_row(one, shingle_hashes(text, words, size)) for one, text in
                 zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)],
                schema=ARROW_SETS)

    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return written(own.mapInArrow(rows, SETS), "shingle-sets")


def least_shared(percent: int) -> int:
    """Shared minhashes that all but one in about two thousand pairs of that similarity reach.

    Pairs below it are compared later, if their groups are still apart then.
    """
    p = percent / 100
    return int(HASHES * p - 3.3 * (HASHES * p * (1 - p)) ** 0.5)


def _members(records: DataFrame) -> DataFrame:
    """(key, id, n): the records of every table bucket that holds more than one."""
    keys = records.select("id", F.explode(F.expr(
        "flatten(transform(first, (a, i) -> transform(second, (b, j) -> xxhash64(i, j, a, b))))"
    )).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return written(keys.join(shared, "key"), "minhash-buckets")


def _hubs(members: DataFrame, degrees: DataFrame) -> DataFrame:
    """(key, hub): in every bucket, the most connected member of each of a few hash classes.

    The text that copies were made from meets more records than the copies do
    and is therefore a hub wherever it occurs. Taking one hub from each of
    several hash classes gives different ones a chance.
    """
    top = F.max(F.struct("degree", (-F.col("id")).alias("id"))).alias("top")
    return (members.join(degrees, "id")
            .groupBy("key", F.pmod(F.xxhash64("id"), F.lit(HUBS)).alias("class")).agg(top)
            .select("key", (-F.col("top.id")).alias("hub")))


@F.arrow_udf(ArrayType(IntegerType()))
def _unpacked(sets: pa.Array, most: pa.Array) -> pa.Array:
    """The shingle hashes of full sets, the smallest ``most`` of each."""
    packed = [x[:4 * n] for x, n in zip(sets.to_pylist(), most.to_pylist(), strict=True)]
    ends = np.cumsum([0] + [len(x) // 4 for x in packed], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def _open_records(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, component): the records of table buckets that hold more than one group."""
    found = (members.select("key", "id").join(groups, "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    apart = (found.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("key"))
    return written(found.join(apart, "key", "left_semi").select("id", "component").distinct(),
                   "open-records")


def _met_shingles(records: DataFrame, sets: DataFrame, most: str) -> DataFrame:
    """(shingle, id, texts): those of each record's smallest ``most`` shingles that another group has too.

    ``texts`` counts the records that have the shingle among theirs.
    """
    each = (records.join(sets.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "shingles"),
                         "id")
            .select("id", "component",
                    F.explode(_unpacked("shingles", F.expr(most).cast("long"))).alias("shingle")))
    common = (each.groupBy("shingle")
              .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                   F.count("*").alias("texts"))
              .where("low < high").select("shingle", "texts"))
    return each.select("id", "shingle").join(common, "shingle")


def _rare_starts(records: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, id, component, n, rest): the rarest shingles by which a record can meet a similar one.

    Every record's shingles are put in one order, the rarest first. ``rest`` counts
    those from a shingle on that another group has too. Where two records first meet
    in that order, they have no more in common than either has left, so only shingles
    with enough left can be the first that two similar records share.

    Two sets that are similar enough also share one of their smallest shingles. Those
    few are compared before whole sets are.
    """
    first = f"n - (n * {percent} + 99) div 100 + 1"
    alike = written(records.join(_met_shingles(records, sets, first), "id", "left_semi"), "like-starts")
    rarest_last = Window.partitionBy("id").orderBy(F.desc("texts"), "shingle")
    sizes = alike.join(sets.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n")), "id")
    return written(_met_shingles(alike, sets, "n").withColumn("rest", F.row_number().over(rarest_last))
                   .join(sizes, "id").where(f"100 * rest >= {percent} * n")
                   .select("shingle", "id", "component", "n", "rest"), "rare-starts")


def _pairs_apart(starts: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (id, hub) of different groups that may be similar by what they have left.

    The smaller set of a pair has to have more left than a set needs in general, which
    spares most members of a large group the comparison with each other.
    """
    smaller = (starts.where(f"{100 + percent} * rest >= {2 * percent} * n")
               .select("shingle", F.col("id").alias("hub"), F.col("component").alias("h"),
                       F.col("n").alias("m"), F.col("rest").alias("r")))
    return (starts.join(smaller, "shingle")
            .where("component != h AND n >= m")
            .where(f"100 * least(rest, r) >= {percent} * (n + m - least(rest, r))")
            .select(F.least("id", "hub").alias("id"), F.greatest("id", "hub").alias("hub")).distinct())


@F.arrow_udf(IntegerType())
def _shared(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many minhashes two signatures share."""
    one, other = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, HASHES)
                  for x in (left, right))
    return pa.array((one == other).sum(axis=1).astype(np.int32))


@F.arrow_udf(LongType())
def _common(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many shingles two full sets have in common."""
    return pa.array([len(np.intersect1d(np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4"), True))
                     for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.int64())


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Add a column of the set table for both records of each pair."""
    side = lambda id_, suffix: sets.select(F.col("doc_id").alias(id_), F.col(column).alias(
        f"{column}_{suffix}"), F.col("n_shingles").alias(f"n_{suffix}"))
    return pairs.join(side("id", "a"), "id").join(side("hub", "b"), "hub")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are as similar as asked for, written."""
    common = _with_both(pairs, sets, "shingles").withColumn(
        "common", _common.asNondeterministic()("shingles_a", "shingles_b"))
    return written(common.where(f"100 * common >= {percent} * (n_a + n_b - common)")
                   .select("id", "hub"), "confirmed-links")


def _components(links: DataFrame) -> DataFrame:
    hubs = links.select(F.col("hub").alias("id"), "hub")
    return connected_components(links.select("id", "hub").union(hubs), "id", "hub")


def near_duplicate_groups(docs: DataFrame, size: int = 3, percent: int = PERCENT,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id): documents linked by similar shingle sets.

    Two documents are linked if their sets have a Jaccard similarity of at
    least ``percent`` hundredths; a component is named by its smallest id. A
    text without words has an empty set and is linked with nothing. Each
    record is first confirmed against the hub whose signature is most like its
    own, then against other hubs with a like signature if the ends are still
    apart. After that neither hubs nor signatures count: records whose bucket still
    holds another group are confirmed against all that they may be similar to by
    their rarest shingles.
    """
    sets = shingle_sets(docs, size, doc_id, text)
    prints = ["n_shingles", "print_a", "print_b"]
    equal = (sets.where("n_shingles > 0").groupBy(*prints).agg(F.min("doc_id").alias("id")))
    records = equal.select("id").join(sets.select(F.col("doc_id").alias("id"), "first", "second"),
                                      "id")
    members = _members(records)
    degrees = written(members.groupBy("id").agg(F.sum("n").alias("degree")), "degrees")
    hubs = written(_hubs(members, degrees), "hubs")
    pairs = members.join(hubs, "key").where("id != hub").select("id", "hub").distinct()
    pairs = _with_both(pairs, sets, "signature").withColumn(
        "shared", _shared.asNondeterministic()("signature_a", "signature_b"))
    pairs = written(pairs.where(F.col("shared") >= least_shared(percent))
                    .where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
                    .select("id", "hub", "shared"), "candidate-pairs")
    best = pairs.groupBy("id").agg(F.max_by("hub", F.struct("shared", -F.col("hub"))).alias("hub"))
    links = _confirmed(best, sets, percent)
    groups = _components(links)
    group_of = lambda name, as_: groups.select(F.col("id").alias(name),
                                               F.col("component").alias(as_))
    apart = (pairs.join(best, ["id", "hub"], "left_anti")
             .join(group_of("id", "g"), "id", "left").join(group_of("hub", "h"), "hub", "left")
             .where(F.coalesce("g", "id") != F.coalesce("h", "hub")).select("id", "hub"))
    links = links.union(_confirmed(apart, sets, percent))
    groups = _components(links)
    starts = _rare_starts(_open_records(members, groups), sets, percent)
    groups = _components(links.union(_confirmed(_pairs_apart(starts, percent), sets, percent)))
    return (sets.select("doc_id", *prints).join(equal, prints, "left")
            .join(groups, "id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "id", "doc_id").alias("component_id")))


def find_near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of each group is kept."""
    found = near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.withColumn("kept", is_first())


def is_first() -> Column:
    return F.col("doc_id") == F.col("component_id")


def drop_near_duplicates(docs: DataFrame, size: int = 3, percent: int = PERCENT) -> DataFrame:
    """One document of each near-duplicate group, with its columns unchanged."""
    others = near_duplicate_groups(docs, size, percent).where(~is_first()).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
