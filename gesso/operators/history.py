"""Type 2 history for a versioned dimension, applied set-based.

A version is a row with a validity interval ``[start_date, end_date)`` and a
``current_flag``. Changes to tracked columns close the current version at the
change instant (keeping its values) and open a new one; changes that touch no
tracked column overwrite the current version in place. Instead of firing once
per changed row, the rules run over all changes at once: per business key,
in time order, each change is compared with the one before (``lag``); a
running sum of the "opens a version" flags numbers the versions, each version
takes its first instant and its last values, and ``lead`` gives its end.
Those per-key scans are split by day, with small per-(key, day) tables
carrying values across day boundaries, so one key with a long history does
not become one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gesso.functions.change import tracked_change
from gesso.operators.keys import dense_keys
from gesso.schema import OPEN_END
from gesso.session import stored

START, END, CURRENT = "start_date", "end_date", "current_flag"


def open_end() -> Column:
    """The end instant of a version that is still open."""
    return F.lit(OPEN_END).cast("timestamp_ntz")


def open_versions(dim: DataFrame, key: str, version_key: str, as_of: str) -> DataFrame:
    """Make a plain dimension versioned: one open, current version per row.

    ``key`` stays as the lasting business key; ``version_key`` is a new dense
    key ordered by ``key``.
    """
    stamped = dim.withColumns({
        START: F.lit(as_of).cast("timestamp_ntz"),
        END: open_end(),
        CURRENT: F.lit(True),
    })
    return dense_keys(stamped, version_key, [F.col(key).asc_nulls_first()])


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Overwrite columns of the rows meeting ``condition``.

    Every assignment reads the old row, as in one SQL ``UPDATE`` statement.
    """
    cond = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})


def latest_change_per_instant(changes: DataFrame, match_on: str, effective: str,
                              change_id: str) -> DataFrame:
    """Drop repeated deliveries and keep the highest change id per (name, instant)."""
    distinct = changes.distinct()
    best = distinct.groupBy(match_on, effective).agg(F.max(change_id).alias(change_id))
    return distinct.join(best, [match_on, effective, change_id], "left_semi")


def apply_changes(versions: DataFrame, changes: DataFrame, key: str, version_key: str,
                  match_on: str, tracked: Sequence[str], effective: str,
                  null_safe: bool = False, sequence: str | None = None,
                  key_start: int | None = None) -> DataFrame:
    """Apply ``changes`` to the current versions and return every version.

    ``changes`` holds ``match_on`` (the name a change targets), the new values
    of every ``tracked`` column and the ``effective`` instant; each change hits
    every current version with exactly that ``match_on`` value. Per ``key``,
    changes apply in time order. A change opens a version when a tracked
    column differs from the values in force (three-valued unless
    ``null_safe``); otherwise it overwrites them in place. Closed versions keep
    their values; new versions get fresh ``version_key`` values after the
    current maximum; untracked columns come from the version they replace.
    Changes to one name should be unique per instant (see
    ``latest_change_per_instant``); otherwise ``sequence`` orders them.
    A change dated before the current version's start cannot be placed any more;
    it fails the job, which then has to rebuild the history from the change log.
    New version keys follow ``key_start`` when given (for example the largest
    key of a wider snapshot the result will join).
    """
    current = versions.where(F.col(CURRENT))
    closed = versions.where(~F.col(CURRENT) | F.col(CURRENT).isNull())
    other = [c for c in versions.columns
             if c not in (key, version_key, START, END, CURRENT, *tracked)]

    base_events = current.select(
        key, *tracked, F.col(START).alias("__t"), F.lit(0).alias("__kind"),
        F.lit(None).cast("bigint").alias("__seq"))
    targets = current.select(key, F.col(match_on).alias("__name"), F.col(START).alias("__from"))
    change_events = (changes.select(F.col(match_on).alias("__name"), *tracked,
                                    F.col(effective).alias("__t"),
                                    (F.col(sequence) if sequence else F.lit(0))
                                    .cast("bigint").alias("__seq"))
                     .join(targets, "__name")
                     .where(F.when(F.col("__t") >= F.col("__from"), F.lit(True)).otherwise(
                         F.raise_error(F.concat(
                             F.lit("a change predates the current version of "), "__name",
                             F.lit(": "), F.col("__t").cast("string"))).cast("boolean")))
                     .select(key, *tracked, "__t", F.lit(1).alias("__kind"), "__seq"))
    # Both tables feed several branches below; each is computed once.
    events = stored(base_events.unionByName(change_events))
    numbered = stored(_number_versions(events, key, tracked, null_safe))

    # A version starts at its first event and holds the values of its last.
    last = F.max(F.struct("__t", "__kind", "__seq", *tracked))
    grouped = numbered.groupBy(key, "__version").agg(F.min("__t").alias(START),
                                                     last.alias("__last"))
    rebuilt = _with_next_start(
        grouped.select(key, "__version", START, *[F.col(f"__last.{c}").alias(c) for c in tracked]),
        key)

    base = current.select(key, version_key, END, *other).withColumnRenamed(END, "__base_end")
    merged = (rebuilt.join(base, key)
              .withColumn(CURRENT, F.col("__next").isNull())
              .withColumn(END, F.coalesce(F.col("__next"), F.col("__base_end")))
              .withColumn(version_key, F.when(F.col("__version") == 1, F.col(version_key))))

    kept = merged.where(F.col(version_key).isNotNull())
    fresh = merged.where(F.col(version_key).isNull()).drop(version_key)
    top = key_start
    if top is None:
        top = versions.agg(F.coalesce(F.max(version_key), F.lit(0)).alias("m")).first()["m"]
    fresh = dense_keys(fresh.select(key, START, *tracked, END, CURRENT, *other),
                       version_key, [F.col(key).asc_nulls_first(), F.col(START).asc()],
                       start=int(top))
    cols = versions.columns
    return (closed.select(*cols)
            .unionByName(kept.select(*cols))
            .unionByName(fresh.select(*cols)))


def _number_versions(events: DataFrame, key: str, tracked: Sequence[str],
                     null_safe: bool) -> DataFrame:
    """Flag events that open a version and number versions per key.

    Events are split by (key, day) so that a key with a long history is not
    one task: each day's events are compared with their predecessor inside
    the day, the first event of a day with the last event of the key's
    previous day (from a one-row-per-day table), and version numbers are the
    opens of earlier days plus the running count inside the day.
    """
    day = events.withColumn("__b", F.date_trunc("day", "__t"))
    in_day = Window.partitionBy(key, "__b").orderBy("__t", "__kind", "__seq")
    by_day = Window.partitionBy(key).orderBy("__b")
    last_of_day = (day.groupBy(key, "__b")
                   .agg(F.max(F.struct("__t", "__kind", "__seq", *tracked)).alias("__last")))
    previous = last_of_day.select(key, "__b", F.lag("__last").over(by_day).alias("__prev"))
    marked = (day.withColumn("__pos", F.row_number().over(in_day))
              .withColumns({f"__lag_{c}": F.lag(c).over(in_day) for c in tracked})
              .join(previous, [key, "__b"]))
    pairs = [(F.when(F.col("__pos") == 1, F.col(f"__prev.{c}")).otherwise(F.col(f"__lag_{c}")),
              F.col(c)) for c in tracked]
    opens = (F.col("__kind") == 0) | tracked_change(pairs, null_safe=null_safe)
    flagged = marked.withColumn("__opens", opens.cast("int"))
    earlier = (flagged.groupBy(key, "__b").agg(F.sum("__opens").alias("__n"))
               .select(key, "__b", F.coalesce(F.sum("__n").over(
                   by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before")))
    running = F.sum("__opens").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (flagged.join(earlier, [key, "__b"])
            .withColumn("__version", F.col("__before") + running))


def _with_next_start(versions: DataFrame, key: str) -> DataFrame:
    """Add ``__next``: the start of the key's next version, found per start day."""
    day = versions.withColumn("__sb", F.date_trunc("day", START))
    in_day = Window.partitionBy(key, "__sb").orderBy(START)
    firsts = day.groupBy(key, "__sb").agg(F.min(START).alias("__first"))
    following = firsts.select(key, "__sb", F.lead("__first").over(
        Window.partitionBy(key).orderBy("__sb")).alias("__next_day"))
    return (day.withColumn("__next_in_day", F.lead(START).over(in_day))
            .join(following, [key, "__sb"])
            .withColumn("__next", F.coalesce("__next_in_day", "__next_day"))
            .drop("__sb", "__next_in_day", "__next_day"))


def update_versions(versions: DataFrame, condition: Column, assignments: Mapping[str, Column],
                    at: str, key: str, version_key: str, tracked: Sequence[str],
                    null_safe: bool = False) -> DataFrame:
    """An ``UPDATE`` of current versions with type 2 handling of tracked columns.

    Current versions meeting ``condition`` whose tracked values the
    assignments change are closed at ``at`` (values kept) and a new current
    version opens there with the assigned values; other matching current
    versions are overwritten in place.
    """
    instant = F.lit(at).cast("timestamp_ntz")
    hit = F.coalesce(condition, F.lit(False)) & F.col(CURRENT)
    pairs = [(F.col(c), assignments[c]) for c in tracked if c in assignments]
    changes = tracked_change(pairs, null_safe=null_safe) if pairs else F.lit(False)
    flagged = versions.withColumn("__hit", hit).withColumn("__opens", hit & changes)

    untouched = flagged.where(~F.col("__hit"))
    in_place = update_where(flagged.where(F.col("__hit") & ~F.col("__opens")), F.lit(True),
                            assignments)
    opening = flagged.where(F.col("__opens"))
    closed = opening.withColumns({END: instant, CURRENT: F.lit(False)})
    opened = (update_where(opening, F.lit(True), assignments)
              .withColumns({START: instant, END: open_end(), CURRENT: F.lit(True)})
              .drop(version_key))
    top = versions.agg(F.coalesce(F.max(version_key), F.lit(0)).alias("m")).first()["m"]
    opened = dense_keys(opened.drop("__hit", "__opens"), version_key,
                        [F.col(key).asc_nulls_first(), F.col(START).asc()], start=int(top))
    cols = versions.columns
    return (untouched.select(*cols).unionByName(in_place.select(*cols))
            .unionByName(closed.select(*cols)).unionByName(opened.select(*cols)))


def as_of(versions: DataFrame, at: str) -> DataFrame:
    """The versions in force at instant ``at``: start <= at < end."""
    instant = F.lit(at).cast("timestamp_ntz")
    return versions.where((F.col(START) <= instant) & (instant < F.col(END)))


def interval_audit(versions: DataFrame, key: str) -> DataFrame:
    """Per key: versions, current versions, gaps, overlaps and inverted intervals.

    Versions are compared with their predecessor in start order; the scan is
    split by (key, start day) with the previous day's last version taken
    from a one-row-per-day table, so a key with many versions is not one task.
    """
    day = versions.select(key, START, END, CURRENT).withColumn("__sb", F.date_trunc("day", START))
    in_day = Window.partitionBy(key, "__sb").orderBy(START, END)
    last_of_day = day.groupBy(key, "__sb").agg(F.max(F.struct(START, END)).alias("__last"))
    previous = last_of_day.select(key, "__sb", F.lag("__last").over(
        Window.partitionBy(key).orderBy("__sb")).alias("__prev"))
    prev_end = F.when(F.row_number().over(in_day) == 1, F.col(f"__prev.{END}")).otherwise(
        F.lag(END).over(in_day))
    marked = day.join(previous, [key, "__sb"]).select(
        key, CURRENT,
        (F.col(START) > prev_end).alias("__gap"),
        (F.col(START) < prev_end).alias("__overlap"),
        (F.col(END) <= F.col(START)).alias("__inverted"))
    return marked.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.coalesce(F.col(CURRENT), F.lit(False))).alias("current_versions"),
        F.count_if(F.coalesce(F.col("__gap"), F.lit(False))).alias("gaps"),
        F.count_if(F.coalesce(F.col("__overlap"), F.lit(False))).alias("overlaps"),
        F.count_if(F.coalesce(F.col("__inverted"), F.lit(False))).alias("inverted"))


def apply_extracts(versions: DataFrame, extracts: DataFrame, key: str, version_key: str, at: str,
                   tracked: Sequence[str]) -> DataFrame:
    """Bring a versioned dimension up to date with full extracts of its source.

    An extract has a row for each ``key`` with the values it found at the instant
    ``at``. A key's first row opens a version, and so does every later row whose
    ``tracked`` values differ from the row before it; nulls equal each other only.
    A key that an extract lacks keeps its version. Repeated rows count once; of
    several rows for one key and instant the greatest counts. ``versions`` may be
    empty. A row older than its key's current version fails the job: it cannot
    be placed any more.
    """
    current = versions.where(F.col(CURRENT))
    rows = (current.select(key, F.col(START).alias("__t"), F.lit(0).alias("__kind"), version_key, *tracked)
            .unionByName(extracts.select(key, F.col(at).alias("__t"), F.lit(1).alias("__kind"),
                                         F.lit(None).cast("bigint").alias(version_key), *tracked)))
    # A key has a row for each extract, so its rows fit one task; grouping keeps them there.
    rows = (rows.repartition(key).groupBy(key, "__t", "__kind")
            .agg(F.max(F.struct(version_key, *tracked)).alias("__row")).select(key, "__t", "__kind", "__row.*"))
    in_time = Window.partitionBy(key).orderBy("__t", "__kind")
    whole = Window.partitionBy(key)
    began = F.max(F.when(F.col("__kind") == 0, F.col("__t"))).over(whole)
    changed = tracked_change([(F.lag(c).over(in_time), F.col(c)) for c in tracked], null_safe=True)
    late = F.raise_error(F.concat(F.lit("an extract predates the current version of "),
                                  F.col(key).cast("string"), F.lit(": "), F.col("__t").cast("string")))
    opened = (rows.withColumn("__began", began)
              .withColumn("__opens", F.when(F.col("__t") < F.col("__began"), late.cast("boolean"))
                          .otherwise((F.row_number().over(in_time) == 1) | changed))
              .where("__opens"))
    dated = stored(
        opened.withColumn("__next", F.lead("__t").over(in_time))
        .select(version_key, key, *tracked, F.col("__t").alias(START),
                F.coalesce("__next", open_end()).alias(END), F.col("__next").isNull().alias(CURRENT)))
    top = versions.agg(F.coalesce(F.max(version_key), F.lit(0)).alias("m")).first()["m"]
    fresh = dense_keys(dated.where(F.col(version_key).isNull()).drop(version_key), version_key,
                       [key, START], start=int(top))
    return (versions.where(~F.col(CURRENT)).unionByName(dated.where(F.col(version_key).isNotNull()))
            .unionByName(fresh))
