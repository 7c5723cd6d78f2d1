"""Ready-to-run jobs over a folder of input tables.

Each job takes a Spark session and a folder holding the pipeline's tables
as ``<name>.parquet`` (``responses``, ``quotes``, ``bars``,
``bronze_quotes``, ``bronze_bars``, ``quote_changes``, ``bar_changes``,
``listings``), runs one task of the pipeline in a fresh lakehouse below the
session's shared folder, and returns its result as a DataFrame. The
``bronze_*`` tables seed the bronze layer; the ``*_changes`` tables are the
change logs that reach it.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import trim_space
from tidemark.functions.time import instant_date
from tidemark.operators import changes as cdc
from tidemark.operators import audit, refine, reports
from tidemark.operators.keyed import insert_missing, latest, never_broadcast, newest_first, update_where, upsert
from tidemark.operators.landing import earliest_delivery_per_day, newest_quote_per_symbol
from tidemark.operators.refine import closes, enrich, load_model, prices, transform_changes
from tidemark.operators.reports import month_ends, trailing_means, trailing_means_at
from tidemark.plans import gold, landing, pipeline, replicate
from tidemark.plans.commits import append_logged, commit
from tidemark.plans.lakehouse import Lakehouse
from tidemark.schemas import (
    BAR_COLUMNS,
    BAR_KEYS,
    BAR_PARTITIONING,
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    POSTIMAGE,
    PREIMAGE,
    QUOTE_COLUMNS,
    QUOTE_KEYS,
)
from tidemark.sinks import layout
from tidemark.sinks.tables import CHANGE_LOG
from tidemark.sources import responses as resp
from tidemark.sources import shapes
from tidemark.sources.fetch import recorded_answers
from tidemark.sources.tables import read_table, table_path
from tidemark.streaming.drain import single_file_glob

GOLD_AS_OF = dt.date(2024, 11, 27)
REFRESH_AS_OF = dt.date(2024, 12, 31)
QUOTES_AT = dt.datetime(2024, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)
BARS_AT = dt.datetime(2024, 9, 30, 23, 59, 59, tzinfo=dt.timezone.utc)
LOG_CUT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
EXCHANGE_TZ = "America/Sao_Paulo"
ROWS_PER_FILE = 5_000_000
SECTOR_REPORT = Path(__file__).parent / "models/sector_report.sql"


def _lh(spark: SparkSession) -> Lakehouse:
    return Lakehouse.open(spark)


def _changes_path(folder: str, name: str) -> str:
    return single_file_glob(table_path(folder, name))


# -- bronze ------------------------------------------------------------------


def bronze_quotes_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze quote job, first run: copy the landing quotes in full (a multiset copy) and start a fresh stream position."""
    lh, begun = _lh(spark), (dt.datetime.now(dt.timezone.utc), 0)
    return replicate.full_load(lh, lh.bronze, "quotes", read_table(spark, folder, "quotes"), position=begun)


def bronze_bars_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze bar job, first run: copy every landing bar delivery, partitioned by month, with a fresh stream position."""
    lh, begun = _lh(spark), (dt.datetime.now(dt.timezone.utc), 0)
    bars = read_table(spark, folder, "bars").select(*BAR_COLUMNS)
    return replicate.full_load(lh, lh.bronze, "bars", bars, position=begun, partitioning=BAR_PARTITIONING)


def _bronze_sync(spark, folder, table, keys, mode="overwrite") -> DataFrame:
    lh = _lh(spark)
    parts = BAR_PARTITIONING if table == "bars" else None
    replicate.full_load(lh, lh.bronze, table, read_table(spark, folder, f"bronze_{table}"), partitioning=parts)
    changes = _changes_path(folder, "quote_changes" if table == "quotes" else "bar_changes")
    return replicate.sync(lh, lh.bronze, table, changes, keys, on_existing_insert=mode)


def bronze_quotes_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze quote job, later runs: stream the quote change log into the bronze quotes seeded from ``bronze_quotes``; the latest change per symbol decides."""
    return _bronze_sync(spark, folder, "quotes", QUOTE_KEYS)


def bronze_bars_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze bar job, later runs: stream the bar change log into the bronze bars seeded from ``bronze_bars``; the latest change per (symbol, date) decides."""
    return _bronze_sync(spark, folder, "bars", BAR_KEYS)


def bronze_quotes_sync_ignoring_existing_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """The quote sync with the insert rule of a ``whenNotMatchedInsert`` merge: an insert for a symbol the table holds is ignored."""
    return _bronze_sync(spark, folder, "quotes", QUOTE_KEYS, mode="ignore")


def bronze_bars_sync_ignoring_existing_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """The bar sync with the insert rule of a ``whenNotMatchedInsert`` merge: an insert for a key the table holds is ignored."""
    return _bronze_sync(spark, folder, "bars", BAR_KEYS, mode="ignore")


def replay_bar_changes_in_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Catch the bronze bars up on the bar change log one commit month at a time, in order."""
    lh = _lh(spark)
    replicate.full_load(lh, lh.bronze, "bars", read_table(spark, folder, "bronze_bars"), partitioning=BAR_PARTITIONING)
    return replicate.replay_in_batches(
        lh, lh.bronze, "bars", read_table(spark, folder, "bar_changes"), BAR_KEYS, period="month"
    )


# -- change logs ---------------------------------------------------------------


def latest_quote_change(spark: SparkSession, folder: str) -> DataFrame:
    """The newest effective change per symbol of the quote change log."""
    return cdc.latest_change(read_table(spark, folder, "quote_changes"), QUOTE_KEYS)


def latest_bar_change(spark: SparkSession, folder: str) -> DataFrame:
    """The newest effective change per (symbol, date) of the bar change log."""
    return cdc.latest_change(read_table(spark, folder, "bar_changes"), BAR_KEYS)


def quote_commit_history(spark: SparkSession, folder: str) -> DataFrame:
    """One line per commit of the quote change log with row counts by change type."""
    return cdc.history(read_table(spark, folder, "quote_changes"))


def bar_commit_history(spark: SparkSession, folder: str) -> DataFrame:
    """One line per commit of the bar change log with row counts by change type and keys touched."""
    return cdc.history(read_table(spark, folder, "bar_changes"), BAR_KEYS)


def transform_quote_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The silver prices model over the quote change log, change metadata kept."""
    return transform_changes(read_table(spark, folder, "quote_changes"), load_model("prices"))


def transform_bar_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The silver closes model over the bar change log, change metadata kept."""
    return transform_changes(read_table(spark, folder, "bar_changes"), load_model("closes"))


def quotes_snapshot_as_of(spark: SparkSession, folder: str, at: dt.datetime = QUOTES_AT) -> DataFrame:
    """The quote table as it stood at ``at``, rebuilt from its change log alone."""
    log = read_table(spark, folder, "quote_changes")
    return cdc.snapshot(cdc.at_or_before(log, timestamp=at), QUOTE_KEYS)


def bars_snapshot_as_of(spark: SparkSession, folder: str, at: dt.datetime = BARS_AT) -> DataFrame:
    """The bar table as it stood at ``at``, rebuilt from its change log alone."""
    log = read_table(spark, folder, "bar_changes")
    return cdc.snapshot(cdc.at_or_before(log, timestamp=at), BAR_KEYS)


def bars_snapshot_as_of_version(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The bar table right after commit ``version`` (default: the median commit), from its change log alone."""
    log = read_table(spark, folder, "bar_changes")
    if version is None:
        ts, version = cdc.median_commit(log)
    else:
        ts = log.filter(F.col(COMMIT_VERSION) == version).select(F.max(COMMIT_TIMESTAMP)).scalar()
    return cdc.snapshot(cdc.at_or_before(log, position=(ts, version)), BAR_KEYS)


def capture_quote_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite bronze quotes with the newest landing quotes and log the
    real differences under a new version; returns the logged rows."""
    lh = _lh(spark)
    store = lh.bronze
    replicate.full_load(lh, store, "quotes", read_table(spark, folder, "bronze_quotes"))
    before = store.read("quotes")
    after = newest_quote_per_symbol(read_table(spark, folder, "quotes"))
    version = commit(lh, store, "quotes", after, log=True, changes=lambda w: cdc.diff(before, w, QUOTE_KEYS))
    log = lh.change_log(store, "quotes").read()
    return log.filter(F.col(COMMIT_VERSION) == version).select(*QUOTE_COLUMNS, CHANGE_TYPE)


def fold_bar_change_log(spark: SparkSession, folder: str, cut: dt.datetime = LOG_CUT) -> DataFrame:
    """Replace all of the stored bar change log before ``cut`` by the state it led to."""
    store = _lh(spark).landing
    store.replace("bar_changes", read_table(spark, folder, "bar_changes"))
    store.replace("bar_changes", cdc.fold(store.read("bar_changes"), BAR_KEYS, cut))
    return store.read("bar_changes")


def quote_validity_periods(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when each version of a symbol's quote was in force, from the quote change log."""
    return cdc.validity_periods(read_table(spark, folder, "quote_changes"), QUOTE_KEYS)


# -- landing -------------------------------------------------------------------


def parse_quote_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed quote rows of the accepted responses; rejects go to quarantine."""
    lh = _lh(spark)
    parsed_all = landing.parse_batch(resp.distinct_responses(read_table(spark, folder, "responses")))
    landing.quarantine(lh, parsed_all)
    return resp.accepted_quotes(parsed_all).select(*resp.PARSED_COLUMNS)


def fetch_and_land(spark: SparkSession, folder: str) -> DataFrame:
    """Request every listed symbol, store and land the answers, and report each landed quote and its number of bars.

    The newest stored response for a symbol stands for the API's answer.
    """
    lh, stored = _lh(spark), read_table(spark, folder, "responses")
    landing.fetch_and_land(lh, read_table(spark, folder, "listings"), lambda symbols: recorded_answers(symbols, stored))
    bars = lh.landing.read(landing.BARS).groupBy("symbol").agg(F.count("*").alias("bars"))
    landed = lh.landing.read(landing.QUOTES).join(bars, "symbol", "left")
    return landed.select(*QUOTE_COLUMNS, F.coalesce("bars", F.lit(0)).alias("bars"))


def quarantine_bad_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored response that cannot be landed, with its first failing reason, kept in the quarantine table."""
    lh = _lh(spark)
    return landing.quarantine(lh, landing.parse_batch(read_table(spark, folder, "responses")))


def latest_quote_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """The newest landing quote per symbol: the source side of the bronze quote upsert."""
    return newest_quote_per_symbol(read_table(spark, folder, "quotes"))


def land_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Landing job over all stored responses: the current-quote table, last response per symbol wins."""
    lh = _lh(spark)
    landing.land(lh, read_table(spark, folder, "responses"), bars=False)
    return lh.landing.read(landing.QUOTES)


def land_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Landing job over all stored responses: the daily-bar table, first delivery per (symbol, date) wins."""
    lh = _lh(spark)
    landing.land(lh, read_table(spark, folder, "responses"), quotes=False)
    return lh.landing.read(landing.BARS)


def bar_dates_in_exchange_zone(spark: SparkSession, folder: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """The landing bar job with bar dates taken in the exchange's time zone ``tz``."""
    lh = _lh(spark)
    landing.land(lh, read_table(spark, folder, "responses"), quotes=False, tz=tz)
    return lh.landing.read(landing.BARS)


def daily_landing_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The landing quote job run once per request day, computed in one pass; ends as one full landing."""
    lh = _lh(spark)
    return landing.land_quotes_daily(lh, read_table(spark, folder, "responses"))


# -- merges on bronze ----------------------------------------------------------


def upsert_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the newest landing quote of each symbol into the bronze quotes and log the rows it changes."""
    lh = _lh(spark)
    store = lh.bronze
    replicate.full_load(lh, store, "quotes", read_table(spark, folder, "bronze_quotes"))
    before = store.read("quotes")
    source = newest_quote_per_symbol(read_table(spark, folder, "quotes"))
    touched = before.join(never_broadcast(source.select(*QUOTE_KEYS)), QUOTE_KEYS, "left_semi")
    commit(
        lh,
        store,
        "quotes",
        upsert(before, source, QUOTE_KEYS),
        log=True,
        changes=lambda _: cdc.diff(touched, source, QUOTE_KEYS),
    )
    return store.read("quotes")


def insert_missing_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Add the earliest landing delivery of every (symbol, date) the bronze bars lack; log the inserts."""
    lh = _lh(spark)
    store = lh.bronze
    replicate.full_load(lh, store, "bars", read_table(spark, folder, "bronze_bars"), partitioning=BAR_PARTITIONING)
    store.set_properties("bars", {CHANGE_LOG: "true"})
    source = earliest_delivery_per_day(read_table(spark, folder, "bars"))
    append_logged(lh, store, "bars", insert_missing(store.read_touched("bars", source), source, BAR_KEYS), BAR_KEYS)
    return store.read("bars")


def update_quote_price(spark: SparkSession, folder: str, symbol: str = "AFYYB3", price: float = 50.0) -> DataFrame:
    """``UPDATE quotes SET price = <price> WHERE symbol = <symbol>`` on bronze,
    logging a preimage and a postimage per row that really changes."""
    lh = _lh(spark)
    store = lh.bronze
    replicate.full_load(lh, store, "quotes", read_table(spark, folder, "bronze_quotes"))
    before = store.read("quotes")
    hit = F.col("symbol") == F.lit(symbol)
    changed = hit & ~F.col("price").eqNullSafe(F.lit(price))

    def images(_):
        rows = before.filter(changed)
        pre = rows.withColumn(CHANGE_TYPE, F.lit(PREIMAGE))
        post = rows.withColumn("price", F.lit(price)).withColumn(CHANGE_TYPE, F.lit(POSTIMAGE))
        return pre.unionByName(post)

    new = update_where(before, hit, {"price": F.lit(price).cast("double")})
    commit(lh, store, "quotes", new, log=True, changes=images)
    return store.read("quotes")


def dedupe_bronze_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the bronze quotes keeping one newest row per symbol, replacing the table it reads."""
    lh = _lh(spark)
    store = lh.bronze
    replicate.full_load(lh, store, "quotes", read_table(spark, folder, "bronze_quotes"))
    commit(lh, store, "quotes", latest(store.read("quotes"), QUOTE_KEYS, newest_first("quoted_at")))
    return store.read("quotes")


# -- layout --------------------------------------------------------------------


def sized_write_bars(spark: SparkSession, folder: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write the bar deliveries in files of at most ``rows_per_file`` rows."""
    lh = _lh(spark)
    return layout.sized_write(lh.bronze, "bar_deliveries", read_table(spark, folder, "bars"), rows_per_file)


def cluster_bronze_bars(spark: SparkSession, folder: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite the bronze bars Z-ordered on symbol and date so filters on either skip files."""
    lh = _lh(spark)
    return layout.cluster_by(
        lh.bronze, "bars", read_table(spark, folder, "bronze_bars"), ["symbol", "date"], rows_per_file, BAR_PARTITIONING
    )


# -- silver --------------------------------------------------------------------


def _clean(spark, folder, name, cleaner) -> DataFrame:
    """Write the checked rows once, then split them into the clean table and
    the quarantine, both read from the checked table."""
    store = _lh(spark).silver
    store.replace(f"{name}_checked", cleaner(read_table(spark, folder, name)))
    checked = store.read(f"{name}_checked")
    store.replace(f"{name}_clean", checked.filter(F.col("reason").isNull()).drop("reason"))
    store.replace(f"{name}_quarantine", checked.filter(F.col("reason").isNotNull()))
    return checked


def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Silver cleaning of bar deliveries: standardized symbols, distinct rows, a reason for failing rows."""
    return _clean(spark, folder, "bars", refine.clean_bars)


def clean_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Silver cleaning of landing quotes: standardized text, distinct rows, a reason for failing rows."""
    return _clean(spark, folder, "quotes", refine.clean_quotes)


def silver_prices_build(spark: SparkSession, folder: str) -> DataFrame:
    """Silver prices job, first run: the prices model over the bronze quotes."""
    lh = _lh(spark)
    return replicate.full_load(lh, lh.silver, "prices", prices(read_table(spark, folder, "bronze_quotes")))


def silver_closes_build(spark: SparkSession, folder: str) -> DataFrame:
    """Silver closes job, first run: the closes model over the bronze bars, partitioned by month."""
    lh = _lh(spark)
    return replicate.full_load(
        lh, lh.silver, "closes", closes(read_table(spark, folder, "bronze_bars")), partitioning=BAR_PARTITIONING
    )


def silver_prices_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Silver prices job, later runs: the quote change feed through the prices model, merged on symbol."""
    lh = _lh(spark)
    replicate.full_load(lh, lh.silver, "prices", prices(read_table(spark, folder, "bronze_quotes")))
    return replicate.sync(
        lh, lh.silver, "prices", _changes_path(folder, "quote_changes"), QUOTE_KEYS, model=load_model("prices")
    )


def silver_closes_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Silver closes job, later runs: the bar change feed through the closes model, merged on (symbol, date)."""
    lh = _lh(spark)
    replicate.full_load(
        lh, lh.silver, "closes", closes(read_table(spark, folder, "bronze_bars")), partitioning=BAR_PARTITIONING
    )
    return replicate.sync(
        lh, lh.silver, "closes", _changes_path(folder, "bar_changes"), BAR_KEYS, model=load_model("closes")
    )


def enrich_closes_with_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze close with the sector and currency of its listing."""
    bars = closes(read_table(spark, folder, "bronze_bars"))
    return enrich(bars, read_table(spark, folder, "listings"), ["symbol"], ["sector", "currency"])


def bars_with_quote_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze close with the quote record that was in force when its day ended."""
    bars = read_table(spark, folder, "bronze_bars").select("symbol", "date", "close")
    periods = cdc.validity_periods(read_table(spark, folder, "quote_changes"), QUOTE_KEYS)
    last_day = bars.agg(F.max("date")).first()[0]
    quotes = cdc.in_force_by_day(periods, last_day).withColumnRenamed("price", "quote_price")
    return enrich(bars, quotes, ["symbol", "date"], ["name", "currency", "quote_price", "range_52w", "valid_from"])


# -- gold ----------------------------------------------------------------------


def gold_trailing_means(spark: SparkSession, folder: str, as_of: dt.date = GOLD_AS_OF) -> DataFrame:
    """Gold job: each symbol's 90, 30 and 7-day mean close as of ``as_of``, rebuilt in full."""
    lh = _lh(spark)
    commit(lh, lh.gold, gold.MEANS, trailing_means(closes(read_table(spark, folder, "bronze_bars")), as_of))
    return lh.gold.read(gold.MEANS).orderBy("symbol")


def gold_price_deviations(spark: SparkSession, folder: str, as_of: dt.date = GOLD_AS_OF) -> DataFrame:
    """Gold job (flagship): each price's percent distance from its symbol's 7, 30 and 90-day means."""
    lh = _lh(spark)
    bars = closes(read_table(spark, folder, "bronze_bars"))
    quotes = prices(read_table(spark, folder, "bronze_quotes"))
    return gold.rebuild(lh, bars, quotes, as_of)


def trailing_means_month_ends(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """The trailing-means report as it read at each month end of ``year``."""
    return trailing_means_at(closes(read_table(spark, folder, "bronze_bars")), month_ends(year))


def trailing_means_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The trailing means after each month of bar changes, kept current from the changes alone."""
    lh, changes = _lh(spark), read_table(spark, folder, "bar_changes")
    month = F.trunc(instant_date(COMMIT_TIMESTAMP), "month")
    for first in sorted(r[0] for r in changes.select(month).distinct().collect()):
        following = (first + dt.timedelta(days=31)).replace(day=1)
        start, end = (F.lit(dt.datetime(d.year, d.month, 1, tzinfo=dt.timezone.utc)) for d in (first, following))
        batch = changes.where((F.col(COMMIT_TIMESTAMP) >= start) & (F.col(COMMIT_TIMESTAMP) < end))
        as_of = following - dt.timedelta(days=1)
        means = gold.means_from_changes(lh, batch, as_of)
        lh.gold.append("means_by_month", means.select(F.lit(as_of).alias("as_of"), *means.columns))
    return lh.gold.read("means_by_month")


def deviations_with_listings(spark: SparkSession, folder: str, as_of: dt.date = GOLD_AS_OF) -> DataFrame:
    """The deviation report with each symbol's listed short name, sector and currency."""
    report = gold_price_deviations(spark, folder, as_of)
    listed = read_table(spark, folder, "listings").select(
        "symbol",
        trim_space("short_name").alias("short_name"),
        "sector",
        F.upper("currency").alias("currency"),
    )
    return enrich(report, listed, ["symbol"], ["short_name", "sector", "currency"]).orderBy("symbol")


def stale_symbols(spark: SparkSession, folder: str, as_of: dt.date = GOLD_AS_OF, max_age_days: int = 10) -> DataFrame:
    """Listed symbols without a close in the ``max_age_days`` before ``as_of``."""
    return reports.stale_symbols(
        read_table(spark, folder, "listings"), closes(read_table(spark, folder, "bronze_bars")), as_of, max_age_days
    ).orderBy("symbol")


def range_position(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze quote's price as a percentage of its 52-week range."""
    return reports.range_position(read_table(spark, folder, "bronze_quotes"))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected responses per UTC request day and reason."""
    return resp.rejects_by_day(read_table(spark, folder, "responses"))


def _valid_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The newest valid delivery of each bar."""
    valid = refine.clean_bars(read_table(spark, folder, "bars")).where("reason IS NULL")
    return latest(valid, BAR_KEYS, newest_first("fetched_at", "close", "open", "high", "low", "volume"))


def gold_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Gold job: weekly and monthly price candles from the newest valid delivery of each bar, rebuilt in full."""
    lh = _lh(spark)
    commit(lh, lh.gold, "candles", reports.candles(_valid_bars(spark, folder)))
    return lh.gold.read("candles")


def gold_sector_index(spark: SparkSession, folder: str) -> DataFrame:
    """Gold job: a daily price index for each sector, all its symbols weighing the same, rebuilt in full."""
    lh = _lh(spark)
    commit(lh, lh.gold, "sector_index", reports.sector_index(_valid_bars(spark, folder), read_table(spark, folder, "listings")))
    return lh.gold.read("sector_index")


def sector_report_from_sql_file(
    spark: SparkSession, folder: str, model: str | Path = SECTOR_REPORT, as_of: dt.date = GOLD_AS_OF
) -> DataFrame:
    """Gold job for users' own models: run a SQL file over the stored deviation report and listings, and keep its result."""
    lh = _lh(spark)
    gold.rebuild(lh, closes(read_table(spark, folder, "bronze_bars")), prices(read_table(spark, folder, "bronze_quotes")), as_of)
    commit(lh, lh.landing, "listings", read_table(spark, folder, "listings"))
    return gold.run_sql_file(lh, model)


# -- audits ----------------------------------------------------------------------


def reconcile_bronze_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze bars that are missing, unsupported, repeated or revised since, judged by the landing deliveries."""
    return audit.reconcile_bars(read_table(spark, folder, "bars"), read_table(spark, folder, "bronze_bars"))


def plan_bar_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed symbol's runs of missing trading days, so that their history can be requested again."""
    return audit.missing_runs(read_table(spark, folder, "listings"), read_table(spark, folder, "bronze_bars"))


def flag_outlier_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered closes far outside their symbol's range of the three months before, kept in a review table."""
    lh = _lh(spark)
    commit(lh, lh.silver, "close_review", audit.outlying_closes(read_table(spark, folder, "bars")))
    return lh.silver.read("close_review")


def response_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the API's answers by month and JSON type, with those that appeared, vanished or changed type."""
    lh = _lh(spark)
    commit(lh, lh.landing, "response_shapes", shapes.monthly_shapes(read_table(spark, folder, "responses")))
    return shapes.shape_changes(lh.landing.read("response_shapes"))


# -- whole runs ------------------------------------------------------------------


def daily_refresh(
    spark: SparkSession, folder: str, as_of: dt.date = REFRESH_AS_OF, lakehouse: str | None = None, create: bool = False
) -> DataFrame:
    """The whole daily run from stored responses: landing, bronze, silver and both gold reports.

    With ``lakehouse``, the responses are merged into the tables stored under that name, and
    only what they change is carried on. ``create`` allows a first run, which finds none.
    """
    lh = Lakehouse.open(spark, lakehouse, create=create)
    return pipeline.daily_refresh(lh, read_table(spark, folder, "responses"), as_of)


def refresh_gold_from_changes(spark: SparkSession, folder: str, as_of: dt.date = REFRESH_AS_OF) -> DataFrame:
    """Nightly catch-up: both change logs through bronze and silver, then the gold reports."""
    lh = _lh(spark)
    replicate.full_load(lh, lh.bronze, "quotes", read_table(spark, folder, "bronze_quotes"))
    replicate.full_load(lh, lh.bronze, "bars", read_table(spark, folder, "bronze_bars"), partitioning=BAR_PARTITIONING)
    for bronze_table, silver_table, model, keys, parts in pipeline.SILVER_TABLES:
        pipeline.standardize_to_silver(lh, bronze_table, silver_table, model, keys, parts)
    return pipeline.catch_up_from_changes(
        lh, _changes_path(folder, "quote_changes"), _changes_path(folder, "bar_changes"), as_of
    )


