"""Laws of change logs, checked on generated tables.

- Applying ``diff(before, after)`` to ``before`` gives ``after``.
- Applying a batch twice equals applying it once.
- Any split of a log into batches in commit order gives the same table as
  one batch.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import rows
from tidemark.operators.changes import apply_changes, diff

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
KEYS = st.sampled_from(["A", "B", "C", "D"])
VALUES = st.one_of(st.none(), st.integers(0, 3))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
LOG = "k string, v int, _change_type string, _commit_version long, _commit_timestamp timestamp"


@SETTINGS
@given(
    before=st.sets(st.tuples(KEYS, VALUES), max_size=6),
    after=st.dictionaries(KEYS, VALUES, max_size=4),
)
def test_diff_then_apply_gives_after(spark, before, after):
    b = spark.createDataFrame(sorted(before, key=str), "k string, v int")
    a = spark.createDataFrame(sorted(after.items(), key=str), "k string, v int")
    log = diff(b, a, ["k"]).select(
        "*", F.lit(1).cast("long").alias("_commit_version"), F.lit(T0).alias("_commit_timestamp")
    )
    assert rows(apply_changes(b, log, ["k"])) == rows(a)


change = st.tuples(KEYS, VALUES, st.sampled_from(["insert", "update_postimage", "update_preimage", "delete"]))


def as_log(spark, commits):
    """One commit per list element; commit i has version i and time i hours
    (versions made unique per key and commit as a well-formed log is)."""
    out = []
    for i, commit in enumerate(commits, start=1):
        seen = set()
        for k, v, kind in commit:
            if kind != "update_preimage" and k in seen:
                continue
            seen.add(k)
            out.append((k, v, kind, i, T0 + dt.timedelta(hours=i)))
    return spark.createDataFrame(out, LOG)


@SETTINGS
@given(
    target=st.lists(st.tuples(KEYS, VALUES), max_size=5),
    commits=st.lists(st.lists(change, min_size=1, max_size=3), min_size=1, max_size=4),
    cut=st.integers(0, 4),
)
def test_batches_in_commit_order_equal_one_batch_and_retries_are_harmless(spark, target, commits, cut):
    t = spark.createDataFrame(target, "k string, v int")
    log = as_log(spark, commits)
    whole = apply_changes(t, log, ["k"])
    early = log.filter(F.col("_commit_version") <= cut)
    late = log.filter(F.col("_commit_version") > cut)
    assert rows(apply_changes(apply_changes(t, early, ["k"]), late, ["k"])) == rows(whole)
    assert rows(apply_changes(whole, log, ["k"])) == rows(whole)
