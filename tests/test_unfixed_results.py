"""Jobs whose result is not fully fixed, checked against brute force.

dedupe_bronze_quotes may keep any of several rows that share the newest
quoted_at, so only its symbols and their newest times are compared, and
each kept row must be one of the stored rows.
"""

from __future__ import annotations

from collections import Counter

from helpers import norm
from tidemark import jobs
from tidemark.sources.tables import read_table


def test_dedupe_keeps_one_newest_stored_row_per_symbol(spark, odd):
    stored = read_table(spark, odd, "bronze_quotes").collect()
    newest = {}
    for r in stored:
        t = r["quoted_at"]
        if r["symbol"] not in newest or (t is not None and (newest[r["symbol"]] is None or t > newest[r["symbol"]])):
            newest[r["symbol"]] = t
    out = jobs.dedupe_bronze_quotes(spark, odd).collect()
    assert Counter(r["symbol"] for r in out) == Counter(set(newest))  # one row per symbol
    assert {r["symbol"]: norm(r["quoted_at"]) for r in out} == {k: norm(v) for k, v in newest.items()}
    stored_rows = {tuple(norm(x) for x in r) for r in stored}
    assert all(tuple(norm(x) for x in r) in stored_rows for r in out)


def test_dedupe_plan_has_no_fixed_order_dependence(spark, small):
    a = sorted((r["symbol"], norm(r["quoted_at"])) for r in jobs.dedupe_bronze_quotes(spark, small).collect())
    b = sorted((r["symbol"], norm(r["quoted_at"])) for r in jobs.dedupe_bronze_quotes(spark, small).collect())
    assert a == b
    assert all(isinstance(s, str) for s, _ in a)
