"""Change-data-capture: reduce, apply, diff, summarise and time-travel change logs.

A change row is a table row plus ``_change_type`` (insert, update_preimage,
update_postimage or delete), ``_commit_version`` and ``_commit_timestamp``.
Changes win by commit order, timestamp first and version second, never by
event time, so late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import as_list, rows_equal
from tidemark.functions.time import instant_date
from tidemark.operators.keyed import latest, never_broadcast
from tidemark.schemas import (
    CHANGE_METADATA,
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
)

def latest_change_order(payload: Sequence[str] = ()) -> list[Column]:
    """Sort order for "latest change": newest commit time, then newest version.

    A well-formed log holds one effective change per key and commit. For
    logs that do not, the order is made total so that every run picks the
    same row: a non-delete before a delete, a postimage before an insert,
    then the greatest payload values (NULL lowest)."""
    return [
        F.desc(COMMIT_TIMESTAMP),
        F.desc(COMMIT_VERSION),
        F.asc((F.col(CHANGE_TYPE) == DELETE).cast("int")),
        F.desc(CHANGE_TYPE),
        *[F.desc_nulls_last(c) for c in payload],
    ]


def drop_preimages(changes: DataFrame) -> DataFrame:
    """Discard the before-images of updates; they never decide a merge."""
    return changes.filter(F.col(CHANGE_TYPE) != PREIMAGE)


def latest_change(changes: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """The newest effective change per key, with all columns unchanged."""
    k = as_list(keys)
    payload = [c for c in changes.columns if c not in k and c not in CHANGE_METADATA]
    return latest(drop_preimages(changes), k, latest_change_order(payload))


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: str | Sequence[str],
    *,
    on_existing_insert: str = "overwrite",
) -> DataFrame:
    """Apply a batch of changes to ``target``; the latest change per key decides.

    - insert or update_postimage: all target rows of the key are replaced by
      one row carrying the change's values (inserted if the key is absent);
    - delete: all target rows of the key are removed;
    - keys without a change keep their rows untouched, duplicates included.

    ``on_existing_insert="ignore"`` keeps the target rows of a key whose
    latest change is an insert, as a ``whenNotMatchedInsert`` merge does.
    The result has the target's columns only.
    """
    if on_existing_insert not in ("overwrite", "ignore"):
        raise ValueError(f"on_existing_insert must be 'overwrite' or 'ignore', not {on_existing_insert!r}")
    k = as_list(keys)
    decided = latest_change(changes, k)
    if on_existing_insert == "ignore":
        blocked = decided.filter(F.col(CHANGE_TYPE) == INSERT).join(never_broadcast(target.select(*k)), k, "left_semi")
        decided = decided.join(never_broadcast(blocked.select(*k)), k, "left_anti")
    kept = target.join(never_broadcast(decided.select(*k)), k, "left_anti")
    written = decided.filter(F.col(CHANGE_TYPE) != DELETE).select(*target.columns)
    return kept.unionByName(written)


def after_position(changes: DataFrame, position: tuple | None) -> DataFrame:
    """Changes strictly after ``(commit_timestamp, commit_version)`` in commit order."""
    if position is None:
        return changes
    ts, version = position
    t, v = F.col(COMMIT_TIMESTAMP), F.col(COMMIT_VERSION)
    ts_lit = F.lit(ts).cast("timestamp")
    return changes.filter((t > ts_lit) | ((t == ts_lit) & (v > F.lit(version))))


def at_or_before(changes: DataFrame, *, timestamp=None, position: tuple | None = None) -> DataFrame:
    """Changes committed at or before an instant, or at or before a
    ``(commit_timestamp, commit_version)`` position in commit order."""
    t, v = F.col(COMMIT_TIMESTAMP), F.col(COMMIT_VERSION)
    if position is not None:
        pts, pv = position
        pts = pts if isinstance(pts, Column) else F.lit(pts).cast("timestamp")
        pv = pv if isinstance(pv, Column) else F.lit(pv)
        return changes.filter((t < pts) | ((t == pts) & (v <= pv)))
    if timestamp is None:
        return changes
    return changes.filter(t <= F.lit(timestamp).cast("timestamp"))


def median_commit(changes: DataFrame) -> tuple:
    """The ``(commit_timestamp, commit_version)`` of the median commit in
    commit order, the lower middle one for an even count.

    Each commit is encoded as one exact number that sorts like the pair
    (microseconds times 10^18 plus the version) and ``percentile_disc``
    picks the middle one in a single aggregate; only that one row reaches
    the driver.
    """
    micros = F.unix_micros(F.col(COMMIT_TIMESTAMP)).cast("decimal(38,0)")
    order_key = (micros * F.lit(10**18).cast("decimal(38,0)") + F.col(COMMIT_VERSION)).cast("decimal(38,0)")
    commits = changes.select(order_key.alias("__k"), COMMIT_TIMESTAMP, COMMIT_VERSION).distinct()
    mid = commits.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY __k)").alias("__m"))
    row = commits.join(mid, commits["__k"] == mid["__m"]).select(COMMIT_TIMESTAMP, COMMIT_VERSION).first()
    return row[COMMIT_TIMESTAMP], int(row[COMMIT_VERSION])


def snapshot(changes: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """The table a log describes when it starts from an empty table: per key,
    the latest effective change unless it is a delete, without metadata."""
    payload = [c for c in changes.columns if c not in CHANGE_METADATA]
    return latest_change(changes, keys).filter(F.col(CHANGE_TYPE) != DELETE).select(*payload)


def fold(changes: DataFrame, keys: str | Sequence[str], cut) -> DataFrame:
    """The log with everything before the instant ``cut`` replaced by the state it led to.

    Per key, the latest earlier change becomes an insert with its own values, version and
    time, or nothing if it is a delete. Later changes stay as they are. A snapshot as of
    ``cut`` or later is the same from both logs. Readers that have not got as far as ``cut``
    must do so first: they would miss the earlier deletes.
    """
    early = F.col(COMMIT_TIMESTAMP) < F.lit(cut).cast("timestamp")
    state = latest_change(changes.where(early), keys).where(F.col(CHANGE_TYPE) != DELETE)
    return changes.where(~early).unionByName(state.withColumn(CHANGE_TYPE, F.lit(INSERT)))


def validity_periods(changes: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """From when to when each version of a row was in force: its payload, ``valid_from``
    and ``valid_to`` (NULL: still in force).

    Any later change of the key ends a period, and a delete starts none. Periods without
    length are left out. A key's changes are put in order month by month, and only the
    first instant of each month is carried over to the month before, so that a key with
    very many changes is not sorted by one task.
    """
    k = as_list(keys)
    payload = [c for c in changes.columns if c not in CHANGE_METADATA]
    one = latest_change(changes, [*k, COMMIT_VERSION]).withColumn("__month", F.trunc(COMMIT_TIMESTAMP, "month"))
    in_month = Window.partitionBy(*k, "__month").orderBy(COMMIT_TIMESTAMP, COMMIT_VERSION)
    one = one.withColumn("__next", F.lead(COMMIT_TIMESTAMP).over(in_month))
    months = one.groupBy(*k, "__month").agg(F.min(COMMIT_TIMESTAMP).alias("__first"))
    later = months.withColumn("__later", F.lead("__first").over(Window.partitionBy(*k).orderBy("__month"))).drop("__first")
    same_key = [F.col(f"o.{c}").eqNullSafe(F.col(f"m.{c}")) for c in [*k, "__month"]]
    periods = one.alias("o").join(later.alias("m"), same_key).select(
        *[F.col(f"o.{c}") for c in payload],
        F.col(CHANGE_TYPE),
        F.col(COMMIT_TIMESTAMP).alias("valid_from"),
        F.coalesce("__next", "__later").alias("valid_to"),
    )
    in_force = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    return periods.where((F.col(CHANGE_TYPE) != DELETE) & in_force).drop(CHANGE_TYPE)


def in_force_by_day(periods: DataFrame, until) -> DataFrame:
    """Which version of a row was in force when each UTC day ended, up to the day ``until``.

    Takes :func:`validity_periods` and adds ``date``. With one row for each key and day, other
    tables find the version of their day by equality: no range has to be searched, and a
    key with very many rows is spread over its days.
    """
    last = F.coalesce(F.date_sub(instant_date("valid_to"), 1), F.lit(until).cast("date"))
    days = periods.withColumn("__first", instant_date("valid_from")).withColumn("__last", F.least(last, F.lit(until).cast("date")))
    days = days.where(F.col("__first") <= F.col("__last"))
    return days.withColumn("date", F.explode(F.sequence("__first", "__last"))).drop("__first", "__last")


def history(changes: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One line per commit version: its time and row counts by change type.

    With ``keys``, also ``distinct_keys``, the number of distinct keys the
    commit touches. Newest commit first.
    """
    ct = F.col(CHANGE_TYPE)
    aggs = [
        F.max(COMMIT_TIMESTAMP).alias(COMMIT_TIMESTAMP),
        F.count_if(ct == INSERT).alias("inserts"),
        F.count_if(ct == PREIMAGE).alias("preimages"),
        F.count_if(ct == POSTIMAGE).alias("postimages"),
        F.count_if(ct == DELETE).alias("deletes"),
        F.count(F.lit(1)).alias("rows"),
    ]
    if keys:
        aggs.append(F.count_distinct(*as_list(keys)).alias("distinct_keys"))
    out = changes.groupBy(COMMIT_VERSION).agg(*aggs)
    cols = [COMMIT_VERSION, COMMIT_TIMESTAMP, "inserts", "preimages", "postimages", "deletes", "rows"]
    if keys:
        cols.append("distinct_keys")
    return out.select(*cols).orderBy(F.desc(COMMIT_TIMESTAMP), F.desc(COMMIT_VERSION))


def diff(before: DataFrame, after: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Row-level changes that turn ``before`` into ``after``: real differences only.

    ``after`` must hold one row per key; ``before`` may hold several, and
    identical rows count once. Per key:

    - only in ``after``: one insert with the after values;
    - only in ``before``: one delete per distinct before row;
    - in both: nothing when every before row equals the after row (NULL
      equals NULL); otherwise one update_preimage per distinct before row
      that differs and one update_postimage with the after values.

    One full outer join on the keys, then one window per key (the key's
    distinct before rows, a handful) decides whether the key changed and
    which joined row carries its postimage; each input is read once.
    """
    k = as_list(keys)
    cols = before.columns
    payload = [c for c in cols if c not in k]
    b = before.select(*cols).distinct().select(
        *[F.col(c).alias(f"__b_{c}") for c in cols], F.lit(True).alias("__in_b")
    )
    a = after.select(*cols).select(*[F.col(c).alias(f"__a_{c}") for c in cols], F.lit(True).alias("__in_a"))
    cond = [F.col(f"__b_{c}") == F.col(f"__a_{c}") for c in k]
    has_b = F.col("__in_b").isNotNull()
    has_a = F.col("__in_a").isNotNull()
    same = rows_equal([F.col(f"__b_{c}") for c in payload], [F.col(f"__a_{c}") for c in payload])
    differs = has_b & has_a & ~same
    key_cols = [F.coalesce(F.col(f"__b_{c}"), F.col(f"__a_{c}")) for c in k]
    w = Window.partitionBy(*key_cols)
    first_row = F.row_number().over(w.orderBy(*[F.col(f"__b_{c}").asc_nulls_first() for c in payload])) == 1
    changed = F.max(differs.cast("int")).over(w) == 1

    def image(prefix: str, kind: str, when: Column) -> Column:
        return F.when(when, F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in cols], F.lit(kind).alias(CHANGE_TYPE)))

    flagged = b.join(a, cond, "full_outer").select(
        "*", differs.alias("__differs"), (changed & first_row).alias("__post")
    )
    images = F.array(
        image("__a_", INSERT, ~has_b),
        image("__b_", DELETE, ~has_a),
        image("__b_", PREIMAGE, F.col("__differs")),
        image("__a_", POSTIMAGE, has_a & has_b & F.col("__post")),
    )
    return flagged.select(F.explode(F.filter(images, lambda x: x.isNotNull())).alias("__c")).select("__c.*")
