"""Mixing sources to target weights by pivotal rounding.

Every source gets a target number of words, so each of its documents should be
repeated target / size times on average: some whole number of times, and once
more with a probability. Those fractional copies are rounded together. A
document is paired with the smaller documents of its group and words move
between the two sides, up or down at random, until the document or its whole
counterpart is settled. The words of the group stay the same, so a group is left
with one unsettled document at most. The leftovers of all groups form the groups
of the next level, and so on up a tree until one document of each source is left
to chance. Everything is built-in expressions; a group holds about as many
documents however large its source is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gesso.llm.common import written

WEIGHTS = (3, 1, 2)
SHARE = 1.5        # words of the mix for each word of the documents
MOST_COPIES = 2
GROUP_SIZE = 500   # documents of a group on average
IDENTITY = ("doc_id", "size", "number")  # what a document's luck and group depend on


def count_words(text: Column) -> Column:
    """Number of stretches without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Add each source's ``target`` to its ``source`` and ``source_size``.

    Sources in order of their names, null last, take the weights in turn. The
    targets add up to ``share`` times all words, which may be at most
    ``most_copies`` times. What a source may not take is shared again among the
    others by weight; sources reach their limit in order of limit by weight, so
    one pass in that order settles all. The table has one row a source.
    """
    if not 0 <= share <= most_copies or min(weights) <= 0:
        raise ValueError("weights must be positive and the share between 0 and the most copies")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (turn % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # Words a unit of weight gets if this source and all later ones stay below their limits;
    # it rises while that is too much for the next source, and falls from there on.
    level = ((F.lit(float(share)) * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * F.lit(float(most_copies)))
            .withColumn("level", level)
            .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def _chance(seed: int, *columns: str) -> Column:
    """Number from 0 to below 1 that depends on the seed and the columns only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def _settle(docs: Column) -> Column:
    """Settle a group of struct<size, part, luck, ...>, largest first: array<double> of new parts.

    All entries are 0 or 1 but for one at most. Documents further on share what
    earlier ones took or gave: their parts are ``low + slope * part`` by now.
    """
    def step(state: Column, doc: Column) -> Column:
        size, part = doc["size"], state["low"] + state["slope"] * doc["part"]
        rest, rest_words = state["rest"] - size, state["words"] - size * doc["part"]
        held = F.greatest(F.least(state["low"] * rest + state["slope"] * rest_words, rest), F.lit(0.0))
        moves = F.struct(
            part.alias("part"), rest.alias("rest"), rest_words.alias("words"), held.alias("held"),
            # Words the document can take from the others, and give to them.
            F.least((1 - part) * size, held).alias("up"),
            F.least(part * size, rest - held).alias("down"))

        def move(m: Column) -> Column:
            rises = doc["luck"] * (m["up"] + m["down"]) < m["down"]
            # The smaller of two amounts settles its side exactly.
            risen = F.when((1 - m["part"]) * size <= m["held"], 1.0).otherwise(m["part"] + m["up"] / size)
            fallen = F.when(m["part"] * size <= m["rest"] - m["held"], 0.0).otherwise(
                m["part"] - m["down"] / size)
            keeps = F.when(m["held"] <= m["up"], 0.0).otherwise(1 - m["up"] / m["held"])
            lacks = F.when(m["rest"] - m["held"] <= m["down"], 0.0).otherwise(
                1 - m["down"] / (m["rest"] - m["held"]))
            settled = (m["up"] + m["down"] <= 0) | m["part"].isin(0.0, 1.0)
            low, slope = state["low"], state["slope"]
            return F.struct(
                F.when(settled, low).when(rises, low * keeps).otherwise(1 - (1 - low) * lacks).alias("low"),
                F.when(settled, slope).when(rises, slope * keeps).otherwise(slope * lacks).alias("slope"),
                m["rest"].alias("rest"), m["words"].alias("words"),
                F.concat(state["parts"], F.array(
                    F.when(settled, m["part"]).when(rises, risen).otherwise(fallen))).alias("parts"))

        # A transform over one element names the amounts, so that each is computed once.
        return F.transform(F.array(moves), move)[0]

    size = F.aggregate(docs, F.lit(0.0), lambda total, d: total + d["size"])
    words = F.aggregate(docs, F.lit(0.0), lambda total, d: total + d["size"] * d["part"])
    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("slope"), size.alias("rest"),
                     words.alias("words"), F.array().cast("array<double>").alias("parts"))
    return F.aggregate(docs, start, step, lambda state: state["parts"])


def _settled(docs: DataFrame, group: Column, seed: int) -> DataFrame:
    """Settle all documents of each source and group but for one at most."""
    # Sizes are doubles within a group, which hold them exactly. Luck comes after the
    # identity: were documents of one size sorted by it, the last ones would all be lucky.
    entry = F.struct(F.col("size").cast("double").alias("size"), "doc_id", "number",
                     _chance(seed, *IDENTITY).alias("luck"), "documents", "part")
    return written(
        docs.groupBy("source", group.alias("group"))
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("docs"))
        .withColumn("parts", _settle(F.col("docs")))
        .select("source", F.explode(F.arrays_zip("docs", "parts")).alias("x"))
        .select("x.docs.doc_id", "source", F.col("x.docs.size").cast("bigint").alias("size"),
                "x.docs.number", "x.docs.documents", F.col("x.parts").alias("part")), "copies")


def round_copies(docs: DataFrame, seed: int = 0, group_size: int = GROUP_SIZE) -> DataFrame:
    """Round the fractional copies in ``part`` so that each source keeps its words.

    ``docs`` has doc_id, source, size (above 0), number (telling equal rows apart),
    documents (how many its source has) and part, which becomes 0 or 1. One group
    of every source waits for what the others leave, so that there are always
    small documents to settle it with. The result depends on the rows and the
    seed, not on where the rows lie.
    """
    largest = docs.agg(F.max("documents")).first()[0] or 0
    count = F.ceil(F.col("documents") / group_size)
    group = F.pmod(F.xxhash64(F.lit(seed), *IDENTITY), count)
    waiting, left = docs.where(group == 0), docs.where(group > 0)
    settled, whole, leftovers = [], F.col("part").isin(0.0, 1.0), -(-largest // group_size) - 1
    while leftovers > 0:
        level = len(settled) + 1
        rounded = _settled(left, group, seed + level)
        settled.append(rounded.where(whole))
        left = rounded.where(~whole)
        if leftovers <= group_size:
            break
        count, leftovers = F.ceil(count / group_size), -(-leftovers // group_size)
        group = F.pmod(F.xxhash64(F.lit(seed + level), *IDENTITY), count)
    last = _settled(waiting.unionByName(left) if settled else waiting, F.lit(0), seed - 1)
    out = last.withColumn("part", F.when(whole, F.col("part")).otherwise(
        (_chance(seed, *IDENTITY) < F.col("part")).cast("double")))
    for part in settled:
        out = out.unionByName(part)
    return out


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                  most_copies: float = MOST_COPIES, seed: int = 0,
                  group_size: int = GROUP_SIZE) -> DataFrame:
    """How often the mix takes every document of ``docs`` (doc_id, text, source).

    Returns doc_id, size (words), source_size, target (words the source should
    give), taken (words the document gives), copies and source, one row for each
    row of ``docs``; other columns are ignored. A source's taken words differ from
    its target by less than one document, nearly always a small one. Texts that
    are null or hold no word have size 0 and are never taken; documents without a
    source are a source of their own. Repeated rows count, and are drawn, each.
    An empty table gives no rows.
    """
    # Equal rows are counted, so that copies of one row spread over the groups.
    sizes = written(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                                count_words(F.col("text")).alias("size"))
                    .groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")), "sizes")
    sources = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.sum(F.when(F.col("size") > 0, F.col("rows")).otherwise(0)).alias("documents"))
    targets = written(source_targets(sources, weights, share, most_copies)
                      .join(sources.select(F.col("source").alias("name"), "documents"),
                            F.col("source").eqNullSafe(F.col("name"))).drop("name"), "targets")
    mean = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(mean)).withColumn("part", mean - F.col("whole"))

    listed = sizes.withColumn("number", F.explode(F.sequence(F.lit(1).cast("bigint"), "rows"))).drop("rows")
    each = targets.select(F.col("source").alias("name"), "documents", "part")
    listed = listed.join(each, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    fractional = (F.col("size") > 0) & (F.col("part") > 0)
    rounded = round_copies(listed.where(fractional), seed, group_size)
    plain = listed.where(~fractional).withColumn("part", F.lit(0.0))
    whole = targets.select(F.col("source").alias("name"), "source_size", "target", "whole")
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("part").cast("bigint")).otherwise(0)
    return (rounded.unionByName(plain).join(whole, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("copies", copies.cast("int"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies", "source"))


def draw_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix itself: every document of ``docs`` as often as ``mix`` takes it.

    Document ids must be unique; documents taken zero times are left out.
    """
    taken = mix.where("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), "copies")).alias("__copy"))
    return docs.join(taken.drop("__copy"), "doc_id").select(*docs.columns)


def mix_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all ``documents`` to the standard weights."""
    return mix_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
