"""Outlying closes against exact quartiles of all recent closes."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from tidemark.operators.audit import outlying_closes


def limits(closes):
    """The narrowest and the widest limits that quartiles off by two percent of the ranks allow."""
    closes, n = sorted(closes), len(closes)
    at = lambda low, high: closes[max(math.floor(low * n) - 1, 0) : min(math.ceil(high * n), n - 1) + 1]
    low = [q1 - 3 * (q3 - q1) for q1 in at(0.23, 0.27) for q3 in at(0.73, 0.77)]
    high = [q3 + 3 * (q3 - q1) for q1 in at(0.23, 0.27) for q3 in at(0.73, 0.77)]
    return min(low), max(low), min(high), max(high)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_flags_match_exact_quartiles(spark, request, folder):
    bars = spark.read.parquet(f"{request.getfixturevalue(folder)}/bars.parquet")
    rows = [r for r in bars.select("symbol", "date", "close", "fetched_at").collect() if r["close"] is not None]
    monthly = defaultdict(list)
    for r in rows:
        monthly[r["symbol"], r["date"].year * 12 + r["date"].month].append(r["close"])
    certain, possible, known = Counter(), Counter(), {}
    for r in rows:
        key = r["symbol"], r["date"].year * 12 + r["date"].month
        if key not in known:
            recent = [c for back in (1, 2, 3) for c in monthly.get((key[0], key[1] - back), [])]
            known[key] = limits(recent) if len(recent) >= 20 else None
        if known[key]:
            low, low_most, high_least, high = known[key]
            certain[tuple(r)] += r["close"] < low or r["close"] > high
            possible[tuple(r)] += r["close"] < low_most or r["close"] > high_least
    got = Counter((r["symbol"], r["date"], r["close"], r["fetched_at"]) for r in outlying_closes(bars).collect())
    assert +certain <= got <= possible and got


def test_few_recent_closes_flag_nothing(spark):
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [("A", dt.date(2024, 1, 1 + i), 10.0 + i % 3, at) for i in range(19)] + [("A", dt.date(2024, 2, 1), 999.0, at), ("A", dt.date(2024, 2, 2), None, at)]
    schema = "symbol string, date date, close double, fetched_at timestamp"
    assert outlying_closes(spark.createDataFrame(rows, schema)).count() == 0
    rows.append(("A", dt.date(2024, 1, 20), 10.0, at))
    assert [r["close"] for r in outlying_closes(spark.createDataFrame(rows, schema)).collect()] == [999.0]
