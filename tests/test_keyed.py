"""Keyed merges and top-1 reductions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators.keyed import insert_missing, latest, newest_first, update_where, upsert


def test_upsert_and_insert_missing(spark):
    target = spark.createDataFrame([("A", 10), ("B", 20)], "k string, v int")
    source = spark.createDataFrame([("B", 21), ("C", 30)], "k string, v int")
    assert sorted(tuple(r) for r in upsert(target, source, ["k"]).collect()) == [("A", 10), ("B", 21), ("C", 30)]
    merged = target.unionByName(insert_missing(target, source, ["k"]))
    assert sorted(tuple(r) for r in merged.collect()) == [("A", 10), ("B", 20), ("C", 30)]


def test_upsert_collapses_duplicate_target_rows(spark):
    target = spark.createDataFrame([("A", 1), ("A", 2), ("B", 5), ("B", 5)], "k string, v int")
    source = spark.createDataFrame([("A", 9)], "k string, v int")
    assert sorted(tuple(r) for r in upsert(target, source, ["k"]).collect()) == [("A", 9), ("B", 5), ("B", 5)]


def test_latest_ranks_nulls_lowest(spark):
    df = spark.createDataFrame([("A", None, 1), ("A", 3, None), ("A", 3, 2), ("B", None, None)], "k string, t int, p int")
    got = {r["k"]: (r["t"], r["p"]) for r in latest(df, ["k"], newest_first("t", "p")).collect()}
    assert got == {"A": (3, 2), "B": (None, None)}


def test_latest_plans_a_partial_limit_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).cast("string").alias("k"), F.col("id").alias("t"))
    plan = latest(df, ["k"], newest_first("t"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_update_where(spark):
    df = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "symbol string, price double")
    got = update_where(df, F.col("symbol") == "A", {"price": F.lit(50.0)}).collect()
    assert sorted(tuple(r) for r in got) == [("A", 50.0), ("B", 2.0)]
