"""Plan shape of the core operators over the small tables.

No cartesian or nested-loop joins, no Python evaluation, no single-partition
exchanges (a window or sort without keys), and filters and column pruning
reaching the Parquet scan.
"""

from __future__ import annotations

import pytest

from tidemark.operators.changes import apply_changes, diff, history, latest_change
from tidemark.operators.keyed import insert_missing, upsert
from tidemark.operators.landing import (
    earliest_delivery_per_day,
    first_bar_per_day,
    last_quote_per_symbol,
    newest_quote_per_symbol,
)
from tidemark.operators.refine import clean_bars, closes, enrich, load_model, prices, transform_changes
from tidemark.operators.reports import deviations, month_ends, stale_symbols, trailing_means, trailing_means_at
from tidemark.sources.responses import accepted_quotes, classify, flatten_bars, parse_quote_payloads
from tidemark.sources.tables import read_table

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "SinglePartition"]


def plans(spark, d):
    def t(name):
        return read_table(spark, d, name)

    bars_closes = closes(t("bronze_bars"))
    means = trailing_means(bars_closes, "2024-11-27")
    parsed = accepted_quotes(classify(t("responses")))
    return {
        "apply_changes": apply_changes(t("bronze_bars"), t("bar_changes"), ["symbol", "date"]),
        "apply_changes_ignore": apply_changes(t("bronze_quotes"), t("quote_changes"), ["symbol"], on_existing_insert="ignore"),
        "latest_change": latest_change(t("quote_changes"), ["symbol"]),
        "history": history(t("bar_changes"), ["symbol", "date"]),
        "diff": diff(t("bronze_quotes"), newest_quote_per_symbol(t("quotes")), ["symbol"]),
        "trailing_means": means,
        "deviations": deviations(means, prices(t("bronze_quotes"))),
        "month_ends": trailing_means_at(bars_closes, month_ends(2024)),
        "stale": stale_symbols(t("listings"), bars_closes, "2024-11-27", 10),
        "parse": parse_quote_payloads(t("responses")),
        "land_quotes": last_quote_per_symbol(parsed),
        "land_bars": first_bar_per_day(flatten_bars(parsed)),
        "earliest": earliest_delivery_per_day(t("bars")),
        "clean": clean_bars(t("bars")),
        "enrich": enrich(bars_closes, t("listings"), ["symbol"], ["sector", "currency"]),
        "transform": transform_changes(t("quote_changes"), load_model("prices")),
    }


def test_no_forbidden_operators(spark, small):
    for name, df in plans(spark, small).items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in FORBIDDEN:
            assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", ["apply_changes", "latest_change", "land_quotes", "earliest"])
def test_top_one_per_key_limits_before_the_shuffle(spark, small, name):
    plan = plans(spark, small)[name]._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_trailing_means_pushes_the_window_into_the_scan(spark, small):
    plan = plans(spark, small)["trailing_means"]._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2024-08-29)" in plan
    assert "ReadSchema: struct<symbol:string>" in plan  # the symbol list reads one column


def test_each_body_is_parsed_once(spark, small):
    plan = plans(spark, small)["parse"]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1


def test_keyed_merges_of_stored_tables_broadcast_neither_side(spark, tmp_path):
    path = str(tmp_path / "bars")
    row = "'A' symbol, date'2024-01-02' date, 1D close, 'insert' _change_type, 1L _commit_version, timestamp'2024-01-02' _commit_timestamp"
    spark.range(1).selectExpr(*row.split(", ")).write.parquet(path)
    changes, keys = spark.read.parquet(path), ["symbol", "date"]
    bars = changes.select(*keys, "close")
    merges = {
        "upsert": upsert(bars, bars, keys),
        "insert_missing": insert_missing(bars, bars, keys),
        "apply_changes": apply_changes(bars, changes, keys),
        "apply_changes_ignore": apply_changes(bars, changes, keys, on_existing_insert="ignore"),
        "trailing_means": trailing_means(bars.withColumnRenamed("close", "price"), "2024-01-31"),
    }
    for name, df in merges.items():
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString(), name
