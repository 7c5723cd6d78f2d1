"""Fetching quotes on the executors through the URL fetcher.

The "API" here is a folder of made-up response bodies read through
``file:`` URLs, so no network or server is involved.
"""

from __future__ import annotations

import tempfile
from pathlib import Path

from tidemark.sources.fetch import UrlFetcher, fetch_responses


def test_fetch_reads_each_symbol_once_and_keeps_missing_as_404(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # Made-up bodies for two symbols; the third symbol has none.
    (folder / "AAAA3.json").write_text('{"results": [{"symbol": "AAAA3"}]}')
    (folder / "BBBB4.json").write_text('{"results": [{"symbol": "BBBB4"}]}')
    fetcher = UrlFetcher(f"file://{folder}/{{symbol}}.json")
    symbols = spark.createDataFrame([("AAAA3",), ("BBBB4",), ("CCCC3",)], "symbol string")
    got = {r["symbol"]: (r["status"], r["body"]) for r in fetch_responses(symbols, fetcher, partitions=2).collect()}
    assert got["AAAA3"] == (200, '{"results": [{"symbol": "AAAA3"}]}')
    assert got["BBBB4"][0] == 200
    assert got["CCCC3"] == (404, None)


def test_url_template_quotes_symbols():
    fetcher = UrlFetcher("https://api.example/quote/{symbol}?range={range}&interval={interval}")
    assert fetcher.url("AB C3") == "https://api.example/quote/AB%20C3?range=3mo&interval=1d"
