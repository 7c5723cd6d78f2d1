"""Gold reports: trailing mean closes and the current price's distance from them.

The means of every horizon come from one ``groupBy`` over the recent closes,
each horizon a conditional aggregate, with partial aggregation before the
shuffle: a symbol holding a large share of the rows reaches the reducers as
one partial row per map task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import (
    cents_to_double,
    exact_price,
    percent_deviation,
    round_div_half_away,
    rounded_mean_of,
)
from tidemark.functions.time import on_or_after_days_before
from tidemark.operators.keyed import never_broadcast
from tidemark.operators.refine import enrich

DEFAULT_HORIZONS = (90, 30, 7)


def _as_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def trailing_means(
    closes: DataFrame,
    as_of,
    horizons: Sequence[int] = DEFAULT_HORIZONS,
    *,
    key: str = "symbol",
    recent: DataFrame | None = None,
) -> DataFrame:
    """Per symbol, the mean of the non-null prices dated on or after
    ``as_of`` minus N calendar days, for each N in ``horizons``.

    The cutoff is inclusive and there is no upper bound: rows dated after
    ``as_of`` count. Means are exact and rounded half away from zero to cents;
    NULL when nothing qualifies. Every symbol of ``closes`` appears, also one
    with only older rows. ``closes`` has columns ``symbol, date, price``.

    Only rows inside the longest window are aggregated (the date filter
    reaches the Parquet scan and skips older row groups or partitions); the
    full symbol list comes from a scan of the symbol column alone. Both sides
    are aggregated by symbol, so their join needs no further shuffle.
    ``recent``, when given, is the same closes already restricted to the
    longest window by the caller (for example by partition pruning).
    """
    day = _as_date(as_of)
    p = exact_price("price")
    start = F.date_sub(day, max(horizons))
    recent = (closes if recent is None else recent).filter(F.col("date") >= start)
    aggs = []
    for n in horizons:
        inside = on_or_after_days_before("date", day, n)
        aggs += [F.sum(F.when(inside, p)).alias(f"__s{n}"), F.count(F.when(inside, p)).alias(f"__n{n}")]
    sums = recent.groupBy(key).agg(*aggs)
    symbols = closes.select(key).distinct()
    out = symbols.join(never_broadcast(sums), key, "left")
    return out.select(
        key, *[rounded_mean_of(F.col(f"__s{n}"), F.col(f"__n{n}")).alias(f"mean_{n}d") for n in horizons]
    )


def deviations(means: DataFrame, prices: DataFrame, *, key: str = "symbol", ordered: bool = True) -> DataFrame:
    """Each price row joined to the means row of its symbol (inner join, exact
    symbol), with ``pct_Nd = (price - mean_Nd) / mean_Nd * 100`` from the
    rounded mean, rounded half away from zero to 2 places; NULL on a NULL or
    zero mean or a NULL price. Ordered by symbol unless ``ordered`` is False
    (stored tables keep no order, so a writer skips the sort)."""
    horizons = [int(c[len("mean_") : -1]) for c in means.columns if c.startswith("mean_")]
    joined = means.join(prices.select(key, "price"), key, "inner")
    out = joined.select(
        key,
        "price",
        *[percent_deviation("price", f"mean_{n}d").alias(f"pct_{n}d") for n in sorted(horizons, key=int)],
    )
    return out.orderBy(key) if ordered else out


def month_ends(year: int) -> list[dt.date]:
    """The last day of each month of ``year``."""
    ends = []
    for m in range(1, 13):
        nxt = dt.date(year + (m == 12), m % 12 + 1, 1)
        ends.append(nxt - dt.timedelta(days=1))
    return ends


def trailing_means_at(
    closes: DataFrame,
    as_of_dates: Sequence[dt.date],
    horizons: Sequence[int] = DEFAULT_HORIZONS,
    *,
    key: str = "symbol",
) -> DataFrame:
    """The trailing-means report as it read at each date of ``as_of_dates``.

    For each ``as_of``: one row per symbol with a row dated on or before it;
    ``mean_Nd`` averages the non-null prices dated from ``as_of - N`` through
    ``as_of`` (later rows never count).

    No cross join: each close is routed only to the report dates whose
    longest window contains it (at most a few), by exploding a filtered
    array of the dates, and the sums are then one ``groupBy``.
    """
    dates = sorted(set(as_of_dates))
    longest = max(horizons)
    date_arr = F.array(*[F.lit(d).cast("date") for d in dates])
    d = F.col("date")
    p = exact_price("price")
    routed = closes.select(
        key,
        "date",
        p.alias("__p"),
        F.explode(F.filter(date_arr, lambda a: (d <= a) & (d >= F.date_sub(a, longest)))).alias("as_of"),
    )
    aggs = []
    for n in horizons:
        inside = F.col("date") >= F.date_sub(F.col("as_of"), n)
        aggs += [
            F.sum(F.when(inside, F.col("__p"))).alias(f"__s{n}"),
            F.count(F.when(inside, F.col("__p"))).alias(f"__n{n}"),
        ]
    sums = routed.groupBy("as_of", key).agg(*aggs)
    # Report rows: every report date on or after a symbol's first row.
    first_seen = closes.groupBy(key).agg(F.min("date").alias("__first"))
    rows = first_seen.select(
        key, F.explode(F.filter(date_arr, lambda a: a >= F.col("__first"))).alias("as_of")
    )
    out = rows.join(sums, ["as_of", key], "left")
    return out.select(
        "as_of",
        key,
        *[rounded_mean_of(F.col(f"__s{n}"), F.col(f"__n{n}")).alias(f"mean_{n}d") for n in horizons],
    )


def stale_symbols(listings: DataFrame, closes: DataFrame, as_of, max_age_days: int) -> DataFrame:
    """Listed symbols whose newest non-null close is more than ``max_age_days``
    calendar days before ``as_of``, or that have none; with the date of that
    close and its age in days (NULL when there is none).

    The newest close per symbol is one partial aggregate over the closes;
    the listings (one row per symbol) are joined to that small result.
    """
    day = _as_date(as_of)
    newest = (
        closes.filter(F.col("price").isNotNull() & (F.col("date") <= day))
        .groupBy("symbol")
        .agg(F.max("date").alias("last_close_date"))
    )
    out = listings.select("symbol").join(newest, "symbol", "left")
    age = F.datediff(day, F.col("last_close_date"))
    return out.filter(F.col("last_close_date").isNull() | (age > max_age_days)).select(
        "symbol", "last_close_date", age.alias("days_since_close")
    )


def range_position(quotes: DataFrame) -> DataFrame:
    """Where each quote's price sits inside its 52-week range ``"lo - hi"``:
    ``(price - lo) / (hi - lo) * 100``, exact and rounded half away from zero
    to 2 places. Low, high and position are NULL when the range text does not
    parse as two numbers; the position is NULL for a NULL price or an empty
    range (``hi = lo``). Row-wise: no shuffle.
    """
    parts = F.split(F.col("range_52w"), r"\s+-\s+", 2)
    lo = F.trim(parts.getItem(0)).try_cast("decimal(18,6)")
    hi = F.trim(parts.getItem(1)).try_cast("decimal(18,6)")
    p_micros = (exact_price("price") * 1_000_000).cast("decimal(38,0)")
    lo_micros = (lo * 1_000_000).cast("decimal(38,0)")
    hi_micros = (hi * 1_000_000).cast("decimal(38,0)")
    hundredths = round_div_half_away((p_micros - lo_micros) * 10_000, hi_micros - lo_micros)
    return quotes.select(
        "symbol",
        "price",
        lo.cast("double").alias("low_52w"),
        hi.cast("double").alias("high_52w"),
        cents_to_double(hundredths).alias("pct_of_range"),
    )


def candles(bars: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly candles of daily bars with one row per (symbol, date).

    NULLs are ignored: the open is that of the first day that has one, the close that of
    the last. ``first_day`` is the period's first calendar day, traded or not.
    """
    period = F.explode(F.create_map(F.lit("week"), F.trunc("date", "week"), F.lit("month"), F.trunc("date", "month")))
    dated = bars.select("*", period.alias("period", "first_day"))
    day_with = lambda c: F.when(F.col(c).isNotNull(), F.col("date"))
    return dated.groupBy("symbol", "period", "first_day").agg(
        F.min_by("open", day_with("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", day_with("close")).alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("days"),
    )


def sector_index(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """A daily price index for each sector in which all its symbols weigh the same.

    ``bars`` hold one positive close per (symbol, date). The level is 100 on a sector's first
    date. From then on it moves by the mean of its symbols' closes relative to their own
    previous ones, however long ago; ``symbols`` is their number. Symbols without a listing or
    sector form the sector NULL. Only the days of a sector are chained, never its bars.
    """
    ratio = F.col("close") / F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    moves = enrich(bars.select("symbol", "date", ratio.alias("ratio")), listings, ["symbol"], ["sector"])
    days = moves.groupBy("sector", "date").agg(F.count("ratio").alias("symbols"), F.avg("ratio").alias("_mean"))
    so_far = F.product(F.coalesce("_mean", F.lit(1.0))).over(Window.partitionBy("sector").orderBy("date"))
    return days.select("sector", "date", "symbols", (100 * so_far).alias("level"))
