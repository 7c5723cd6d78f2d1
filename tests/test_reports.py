"""Trailing means and deviations on hand-made closes with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators.reports import deviations, month_ends, trailing_means, trailing_means_at
from tidemark.plans import gold
from tidemark.plans.lakehouse import Lakehouse

D = dt.date


def closes_df(spark):
    rows = [
        ("A", D(2024, 3, 31), 12.0), ("A", D(2024, 3, 30), None), ("A", D(2024, 3, 24), 10.0),
        ("A", D(2024, 3, 23), 20.0), ("A", D(2024, 3, 1), 30.0), ("A", D(2024, 2, 29), 40.0),
        ("A", D(2024, 1, 1), 50.0), ("A", D(2023, 12, 31), 999.0),
        ("B", D(2023, 6, 1), 5.0),
        ("C", D(2024, 3, 29), 0.0),
        ("D", D(2024, 3, 28), 1.00), ("D", D(2024, 3, 29), 1.01),
        ("E", D(2024, 4, 2), 8.0),
    ]
    return spark.createDataFrame(rows, "symbol string, date date, price double")


def prices_df(spark):
    rows = [("A", 13.20), ("B", 6.00), ("C", 1.00), ("D", 2.02), ("F", 3.00)]
    return spark.createDataFrame(rows, "symbol string, price double")


def test_trailing_means_worked_case(spark):
    got = {r["symbol"]: r for r in trailing_means(closes_df(spark), "2024-03-31").collect()}
    assert set(got) == {"A", "B", "C", "D", "E"}
    assert (got["A"]["mean_7d"], got["A"]["mean_30d"], got["A"]["mean_90d"]) == (11.0, 18.0, 27.0)
    assert (got["B"]["mean_7d"], got["B"]["mean_30d"], got["B"]["mean_90d"]) == (None, None, None)
    assert got["C"]["mean_7d"] == 0.0
    assert got["D"]["mean_7d"] == 1.01  # 1.005 rounds half away from zero
    assert got["E"]["mean_90d"] == 8.0  # later rows count: no upper bound


def test_deviations_worked_case(spark):
    means = trailing_means(closes_df(spark), "2024-03-31")
    got = deviations(means, prices_df(spark)).collect()
    assert [r["symbol"] for r in got] == ["A", "B", "C", "D"]
    by = {r["symbol"]: r for r in got}
    assert (by["A"]["pct_7d"], by["A"]["pct_30d"], by["A"]["pct_90d"]) == (20.0, -26.67, -51.11)
    assert by["B"]["pct_7d"] is None
    assert by["C"]["pct_7d"] is None  # zero mean
    assert by["D"]["pct_7d"] == 100.0  # from the rounded mean 1.01


def test_negative_half_rounds_away_from_zero(spark):
    df = spark.createDataFrame([("X", D(2024, 1, 1), -1.005)], "symbol string, date date, price double")
    assert trailing_means(df, "2024-01-01").first()["mean_7d"] == -1.01


def test_month_end_report_has_upper_bound(spark):
    out = trailing_means_at(closes_df(spark), [D(2024, 2, 29), D(2024, 3, 31)]).collect()
    got = {(r["as_of"], r["symbol"]): r for r in out}
    # At Feb 29 only rows up to Feb 29 count; A's 30-day window is Jan 30..Feb 29.
    assert got[(D(2024, 2, 29), "A")]["mean_30d"] == 40.0
    # E first trades in April: absent at both month ends.
    assert (D(2024, 3, 31), "E") not in got
    # B has old rows only: present with NULL means.
    assert got[(D(2024, 3, 31), "B")]["mean_90d"] is None


def test_month_ends():
    ends = month_ends(2024)
    assert ends[1] == D(2024, 2, 29) and ends[-1] == D(2024, 12, 31) and len(ends) == 12


def test_report_plan_is_one_aggregate_without_cartesian(spark):
    plan = trailing_means(closes_df(spark), "2024-03-31")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_month_end_report_plan_has_no_cross_join(spark):
    df = trailing_means_at(closes_df(spark), month_ends(2024))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert df.filter(F.col("mean_7d").isNotNull()).count() >= 1


def test_any_sql_file_over_stored_tables_becomes_a_gold_table(spark, tmp_path):
    lh = Lakehouse.open(spark)
    lh.gold.replace("deviations", spark.sql("SELECT 'A' symbol, 2D price UNION ALL SELECT 'B', 4D"))
    lh.landing.replace("listings", spark.sql("SELECT 'A' symbol, 'x' sector"))
    model = tmp_path / "dearest.sql"
    model.write_text("SELECT max(price) AS price FROM {deviations} JOIN {listings} USING (symbol)")
    gold.run_sql_file(lh, model)
    assert lh.gold.read("dearest").first()["price"] == 2.0
    model.write_text("SELECT count(*) AS n FROM {deviations}")
    assert gold.run_sql_file(lh, model).first()["n"] == 2
