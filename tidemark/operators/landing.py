"""Landing rules: which response sets the current quote, which bar is kept.

Responses are applied in request order, ``(requested_at, response_id)``.
The current-quote table keeps the last applied response per symbol, with
no freshness check. The daily-bar table keeps the first bar seen per
``(symbol, date)``; within one response the earlier element wins.
Both are top-1-per-key reductions, so a batch gives the same table as
applying its responses one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.keyed import latest, newest_first, oldest_first
from tidemark.schemas import BAR_COLUMNS, BAR_KEYS, QUOTE_COLUMNS, QUOTE_KEYS


def request_order_desc() -> list:
    """Newest request first: the last applied response comes first."""
    return [F.desc("requested_at"), F.desc("response_id")]


def bar_arrival_order() -> list:
    """Oldest request first, then the bar's place in its response."""
    return [F.asc("requested_at"), F.asc("response_id"), F.asc("pos")]


def last_quote_per_symbol(parsed: DataFrame) -> DataFrame:
    """The quote of the last response per quote symbol, in request order."""
    return latest(parsed, QUOTE_KEYS, request_order_desc()).select(*QUOTE_COLUMNS)


def first_bar_per_day(flat_bars: DataFrame) -> DataFrame:
    """The first delivered bar per ``(symbol, date)``, in request order."""
    return latest(flat_bars, BAR_KEYS, bar_arrival_order()).select(*BAR_COLUMNS)


def newest_quote_per_symbol(quotes: DataFrame) -> DataFrame:
    """The newest observation per symbol of a quote feed: greatest quoted_at,
    then price, name, currency and range, NULL below every value."""
    return latest(quotes, QUOTE_KEYS, newest_first("quoted_at", "price", "name", "currency", "range_52w"))


def earliest_delivery_per_day(bars: DataFrame) -> DataFrame:
    """The first delivery per (symbol, date) of a bar feed: earliest
    fetched_at, then the smallest close, open, high, low and volume (NULL
    last); fetched_at is dropped."""
    order = oldest_first("fetched_at", "close", "open", "high", "low", "volume")
    return latest(bars, BAR_KEYS, order).select(*BAR_COLUMNS)
