"""Every job with expected-result SQL beside its code matches it on real and odd tables.

The SQL runs in DuckDB over the same Parquet files; rows are compared as
multisets.
"""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from helpers import duck_rows, rows
from tidemark import jobs

LIB = Path(__file__).resolve().parent.parent / "tidemark"
SQL = {p.name[: -len(".duckdb.sql")]: p for p in sorted(LIB.rglob("*.duckdb.sql"))}
TABLES = ["listings", "responses", "quotes", "bars", "bronze_quotes", "bronze_bars", "quote_changes", "bar_changes"]


def job(name):
    return getattr(jobs, name)


def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    expected = duck_rows(duck(odd), SQL[name].read_text())
    assert rows(job(name)(spark, odd)) == expected


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql_on_small_tables(spark, small, name):
    expected = duck_rows(duck(small), SQL[name].read_text())
    assert rows(job(name)(spark, small)) == expected
