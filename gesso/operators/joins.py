"""Join operators the loads and syncs use.

Equi-joins are left to Catalyst and adaptive execution: a side measured small
at run time is broadcast, larger sides are sort-merge joined, and partitions
of a hot key are split by the skew-join rule. Explicit broadcasts are used only
for sides whose size is known in advance (one picked row) or checked first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gesso.functions.hashing import seeded_hash, seeded_index



def anti_join_new(src: DataFrame, target: DataFrame, on: Sequence[str],
                  null_safe: bool = False) -> DataFrame:
    """Rows of ``src`` whose key the target lacks (new rows only).

    Every matching source row passes, including repeats within the batch.
    With plain comparison a null key never matches and so always passes;
    ``null_safe`` treats null as an ordinary value.
    """
    keys = target.select(*[F.col(c).alias(f"__t_{c}") for c in on]).distinct()
    if null_safe:
        cond = [src[c].eqNullSafe(keys[f"__t_{c}"]) for c in on]
    else:
        cond = [src[c] == keys[f"__t_{c}"] for c in on]
    return src.join(keys, cond, "left_anti")


def lowest_id_by(df: DataFrame, key: str | Sequence[str], id_col: str,
                 out: str | None = None, count_col: str | None = None) -> DataFrame:
    """One row per business key with the lowest id bearing it.

    Resolves a correlated "any one match" lookup deterministically; a partial
    aggregate per partition keeps a hot key from reaching one task whole.
    """
    keys = [key] if isinstance(key, str) else list(key)
    aggs = [F.min(id_col).alias(out or id_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*keys).agg(*aggs)


def random_pick(df: DataFrame, seed: int, n: int = 1,
                columns: Sequence[str] | None = None) -> DataFrame:
    """``n`` rows chosen uniformly at random, the same for the same seed and rows.

    Each row gets a hash of the seed and its values; the smallest hashes win,
    with the values themselves breaking ties. Planned as a distributed top-n.
    """
    cols = list(columns or df.columns)
    h = seeded_hash(seed, *cols)
    return (df.withColumn("__pick", h)
            .orderBy(F.col("__pick"), *[F.col(c).asc_nulls_first() for c in cols])
            .limit(n).drop("__pick"))


def attach_picked(left: DataFrame, table: DataFrame, key: str, seed: int,
                  salt_buckets: int = 64) -> DataFrame:
    """Join every left row to all ``table`` rows sharing one randomly picked key value.

    The value is drawn once for the whole statement (an uncorrelated scalar
    subquery, evaluated once), so every left row gets the same one; every
    table row bearing it joins, which multiplies left rows when the key
    repeats. As all left rows carry that one key, each also gets one of
    ``salt_buckets`` salts and the few picked rows are copied over all of
    them: the join spreads evenly whatever the size of either side.
    """
    picked = random_pick(table, seed).select(F.col(key).alias("__picked"))
    chosen = (table.join(picked, F.col(key) == F.col("__picked"), "left_semi")
              .withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))))
    salt = F.pmod(F.xxhash64(*left.columns), F.lit(salt_buckets)).cast("int")
    marked = left.withColumn("__pick", picked.scalar()).withColumn("__salt", salt)
    return (marked.join(chosen, (marked["__pick"] == chosen[key])
                        & (marked["__salt"] == chosen["__copy"]))
            .drop("__pick", "__salt", "__copy"))


def assign_random(left: DataFrame, table: DataFrame, dense_key: str, seed: int,
                  draw_by: Sequence[str]) -> DataFrame:
    """Give each left row one ``table`` row drawn independently with equal chance.

    ``table`` must carry a dense key 1..m. Each left row hashes its
    ``draw_by`` values with the seed to an index in 1..m and equi-joins on it,
    so draws spread evenly and no key is hot.
    """
    m = table.agg(F.count(F.lit(1)).alias("m")).first()["m"]
    if m == 0:
        return left.join(table, F.lit(False), "inner")
    drawn = left.withColumn("__draw", seeded_index(seed, m, *draw_by))
    return drawn.join(table, F.col("__draw") == table[dense_key]).drop("__draw")
