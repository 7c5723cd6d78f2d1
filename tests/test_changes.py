"""Applying, diffing and replaying change logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import rows
from tidemark.operators.changes import apply_changes, diff, history, latest_change, snapshot

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def t(h):
    return T0 + dt.timedelta(hours=h)


SCHEMA = "k string, v int, _change_type string, _commit_version long, _commit_timestamp timestamp"


def decision_case(spark):
    target = spark.createDataFrame([("A", 10), ("B", 20), ("C", 30), ("D", 40), ("G", 70)], "k string, v int")
    changes = spark.createDataFrame(
        [
            ("A", 10, "update_preimage", 1, t(1)), ("A", 11, "update_postimage", 1, t(1)),
            ("A", 11, "update_preimage", 2, t(1)), ("A", 12, "update_postimage", 2, t(1)),
            ("B", 20, "delete", 3, t(2)),
            ("C", 30, "delete", 3, t(2)), ("C", 33, "insert", 4, t(3)),
            ("E", 50, "insert", 4, t(3)),
            ("F", 60, "update_postimage", 4, t(3)),
            ("G", 70, "update_preimage", 4, t(3)),
            ("H", 80, "insert", 3, t(2)), ("H", 80, "delete", 4, t(3)),
        ],
        SCHEMA,
    )
    return target, changes


def as_map(df):
    return {r["k"]: r["v"] for r in df.collect()}


def test_decision_table_default(spark):
    target, changes = decision_case(spark)
    assert as_map(apply_changes(target, changes, ["k"])) == {"A": 12, "C": 33, "D": 40, "E": 50, "F": 60, "G": 70}


def test_decision_table_ignore_existing_insert(spark):
    target, changes = decision_case(spark)
    got = as_map(apply_changes(target, changes, ["k"], on_existing_insert="ignore"))
    assert got == {"A": 12, "C": 30, "D": 40, "E": 50, "F": 60, "G": 70}


def test_duplicate_target_rows_are_replaced_or_kept(spark):
    target = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3), ("B", 3)], "k string, v int")
    changes = spark.createDataFrame([("A", 9, "update_postimage", 1, t(1))], SCHEMA)
    got = sorted(tuple(r) for r in apply_changes(target, changes, ["k"]).collect())
    assert got == [("A", 9), ("B", 3), ("B", 3)]


def test_null_keys_never_match(spark):
    target = spark.createDataFrame([(None, 1)], "k string, v int")
    changes = spark.createDataFrame([(None, 2, "update_postimage", 1, t(1))], SCHEMA)
    got = sorted((r["k"], r["v"]) for r in apply_changes(target, changes, ["k"]).collect())
    assert got == [(None, 1), (None, 2)]


def test_applying_twice_equals_once(spark):
    target, changes = decision_case(spark)
    once = apply_changes(target, changes, ["k"])
    assert rows(apply_changes(once, changes, ["k"])) == rows(once)


@pytest.mark.parametrize("cut_hour", [1, 2, 3])
def test_any_commit_ordered_split_equals_one_batch(spark, cut_hour):
    target, changes = decision_case(spark)
    early = changes.filter(F.col("_commit_timestamp") <= F.lit(t(cut_hour)))
    late = changes.filter(F.col("_commit_timestamp") > F.lit(t(cut_hour)))
    stepwise = apply_changes(apply_changes(target, early, ["k"]), late, ["k"])
    assert rows(stepwise) == rows(apply_changes(target, changes, ["k"]))


def test_diff_then_apply_gives_after(spark):
    before = spark.createDataFrame(
        [("A", 1), ("A", 2), ("B", 3), ("C", None), ("D", 5), ("D", 5)], "k string, v int"
    )
    after = spark.createDataFrame([("A", 2), ("C", None), ("D", 6), ("E", 7)], "k string, v int")
    d = diff(before, after, ["k"])
    kinds = sorted((r["k"], r["v"], r["_change_type"]) for r in d.collect())
    assert kinds == [
        ("A", 1, "update_preimage"), ("A", 2, "update_postimage"),
        ("B", 3, "delete"),
        ("D", 5, "update_preimage"), ("D", 6, "update_postimage"),
        ("E", 7, "insert"),
    ]
    log = d.withColumn("_commit_version", F.lit(1).cast("long")).withColumn("_commit_timestamp", F.lit(t(1)))
    assert rows(apply_changes(before, log, ["k"])) == rows(after)


def test_latest_change_and_snapshot(spark):
    _, changes = decision_case(spark)
    latest = {r["k"]: (r["v"], r["_change_type"]) for r in latest_change(changes, ["k"]).collect()}
    assert latest["A"] == (12, "update_postimage") and latest["H"] == (80, "delete")
    assert "G" not in latest  # preimages only
    assert as_map(snapshot(changes, ["k"])) == {"A": 12, "C": 33, "E": 50, "F": 60}


def test_history_counts(spark):
    _, changes = decision_case(spark)
    h = history(changes, ["k"]).collect()
    assert [r["_commit_version"] for r in h] == [4, 3, 2, 1]
    v4 = h[0]
    assert (v4["inserts"], v4["preimages"], v4["postimages"], v4["deletes"], v4["rows"], v4["distinct_keys"]) == (
        2, 1, 1, 1, 5, 5,
    )
