"""Checks of stored bars: against their source, and against the trading calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.keyed import latest, newest_first
from tidemark.schemas import BAR_KEYS

#: Size of the quantile sketches. Their quartiles are off by about a third of a percent of the ranks.
SKETCH = 1_000


def reconcile_bars(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys whose stored bar disagrees with the newest delivery, with the first failing check.

    ``not_in_bronze``: delivered, not stored. ``not_in_landing``: stored, never delivered.
    ``repeated``: stored more than once. ``close_differs``: the closes differ (NULL equals
    NULL). Both sides are reduced by key first, so they meet one row to one.
    """
    landed = latest(deliveries, BAR_KEYS, newest_first("fetched_at", "close"))
    landed = landed.select(*BAR_KEYS, F.col("close").alias("landing_close"), F.lit(True).alias("landed"))
    held = stored.groupBy(*BAR_KEYS).agg(F.count("*").alias("copies"), F.max("close").alias("bronze_close"))
    close = F.when(F.col("copies") == 1, F.col("bronze_close"))
    issue = (
        F.when(F.col("copies").isNull(), "not_in_bronze")
        .when(F.col("landed").isNull(), "not_in_landing")
        .when(F.col("copies") > 1, "repeated")
        .when(~F.col("landing_close").eqNullSafe(F.col("bronze_close")), "close_differs")
    )
    both = landed.join(held, BAR_KEYS, "full_outer")
    return both.select(*BAR_KEYS, issue.alias("issue"), "landing_close", close.alias("bronze_close")).where("issue IS NOT NULL")


def missing_runs(listings: DataFrame, bars: DataFrame) -> DataFrame:
    """Runs of trading days on which a listed symbol has no bar.

    Trading days are the dates of ``bars``, numbered in order. A symbol is expected from
    ``listed_on`` through ``delisted_on`` (NULL: no end). A gap shows as a jump between the
    numbers of the days that it has, so the days it lacks are never listed one by one.
    """
    days = bars.select("date").distinct()
    first, last = days.agg(F.min("date"), F.max("date")).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    # One row for each day of the calendar: small, however many bars there are.
    every = days.agg(F.min("date").alias("a"), F.max("date").alias("b")).select(F.explode(F.sequence("a", "b")).alias("date"))
    calendar = every.join(days.withColumn("trading", F.lit(1)), "date", "left").select(
        "date", F.count("trading").over(Window.orderBy("date")).alias("day"), F.col("trading").isNotNull().alias("trading")
    )
    from_day = F.col("day") + (~F.col("trading")).cast("int")
    expected = (
        listings.select(
            "symbol",
            F.greatest("listed_on", first).alias("opened"),
            F.least(F.coalesce("delisted_on", last), last).alias("closed"),
        )
        .join(calendar.select(F.col("date").alias("opened"), from_day.alias("from_day")), "opened")
        .join(calendar.select(F.col("date").alias("closed"), F.col("day").alias("to_day")), "closed")
        .where("from_day <= to_day")
        .select("symbol", "from_day", "to_day")
    )
    held = (
        bars.select("symbol", "date")
        .distinct()
        .join(calendar.select("date", "day"), "date")
        .join(expected, "symbol")
        .where("day BETWEEN from_day AND to_day")
        .select("symbol", "day")
    )
    ends = expected.select("symbol", F.explode(F.array(F.col("from_day") - 1, F.col("to_day") + 1)).alias("day"))
    before = F.lag("day").over(Window.partitionBy("symbol").orderBy("day"))
    gaps = held.unionByName(ends).withColumn("before", before).where("day - before > 1")
    gaps = gaps.select("symbol", (F.col("before") + 1).alias("a"), (F.col("day") - 1).alias("b"))
    dated = calendar.where("trading").select("date", "day")
    return (
        gaps.join(dated.select(F.col("day").alias("a"), F.col("date").alias("first_day")), "a")
        .join(dated.select(F.col("day").alias("b"), F.col("date").alias("last_day")), "b")
        .select("symbol", "first_day", "last_day", (F.col("b") - F.col("a") + 1).alias("days"))
    )


def outlying_closes(bars: DataFrame, months: int = 3, reach: float = 3.0, least: int = 20) -> DataFrame:
    """Delivered closes far outside the range of their symbol's recent closes.

    Recent are all closes delivered for the ``months`` calendar months before the close's own.
    A close is reported if it lies more than ``reach`` times the distance of their quartiles
    ``q1`` and ``q3`` outside them, and if there are at least ``least`` recent closes. Repeated
    deliveries count and are reported each. The quartiles come from mergeable sketches of single
    months: the closes are never sorted, and a symbol with very many is summed up where it lies.
    """
    priced = bars.where("close IS NOT NULL").select("symbol", "date", "close", "fetched_at", F.trunc("date", "month").alias("_month"))
    monthly = priced.groupBy("symbol", "_month").agg(F.kll_sketch_agg_double("close", SKETCH).alias("sketch"))
    judged = F.explode(F.array(*[F.add_months("_month", n).alias(str(n)) for n in range(1, months + 1)]))
    recent = monthly.select("symbol", "sketch", judged.alias("_month")).groupBy("symbol", "_month")
    merged = recent.agg(F.kll_merge_agg_double("sketch", SKETCH).alias("sketch"))
    quartile = lambda rank: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
    limits = merged.where(F.kll_sketch_get_n_double("sketch") >= least).select("symbol", "_month", quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    margin = reach * (F.col("q3") - F.col("q1"))
    outside = (F.col("close") < F.col("q1") - margin) | (F.col("close") > F.col("q3") + margin)
    return priced.join(limits, ["symbol", "_month"]).where(outside).drop("_month")
