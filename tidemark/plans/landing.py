"""Landing jobs: quote API responses into the current-quote and daily-bar tables.

One run parses every response once, sets rejects aside in the
``quarantine`` table, upserts the current-quote table (last response per
symbol wins, no freshness check) and inserts unseen ``(symbol, date)`` bars
(first delivery wins; stored bars are never updated). Each table is written
once per run and its row changes go to its change log. The first run
creates the tables; later runs merge into them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import rows_equal
from tidemark.functions.time import instant_date
from tidemark.operators.changes import diff
from tidemark.operators.keyed import insert_missing, latest, never_broadcast, upsert
from tidemark.operators.landing import (
    request_order_desc,
    first_bar_per_day,
    last_quote_per_symbol,
)
from tidemark.plans.commits import append_logged, commit
from tidemark.plans.lakehouse import Lakehouse
from tidemark.schemas import (
    BAR_KEYS,
    BAR_PARTITIONING,
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    QUOTE_COLUMNS,
    QUOTE_KEYS,
)
from tidemark.sinks.tables import CHANGE_LOG, VERSION
from tidemark.sources.fetch import fetch_responses
from tidemark.sources.responses import accepted_quotes, classify, flatten_bars, rejects

QUOTES = "quotes"
BARS = "bars"
QUARANTINE = "quarantine"


def parse_batch(responses: DataFrame) -> DataFrame:
    """Classify and parse a batch of responses once, materialised in the
    checkpoint folder so that quotes, bars and rejects reuse one parse.

    Stored retries (identical copies) are not removed here: they cannot
    change which response is last or which bar is first, and skipping the
    dedupe saves a shuffle of every raw body. Rejects are deduplicated.
    """
    classified = classify(responses).drop("body")
    return classified.checkpoint(eager=True)


def land_quotes(lh: Lakehouse, parsed: DataFrame) -> DataFrame:
    """Upsert the last quote per symbol of this batch into ``landing.quotes``."""
    store = lh.landing
    source = last_quote_per_symbol(parsed)
    if not store.exists(QUOTES):
        commit(lh, store, QUOTES, source, log=True, changes=lambda w: w.withColumn(CHANGE_TYPE, F.lit(INSERT)))
    else:
        before = store.read(QUOTES)
        touched = before.join(never_broadcast(source.select(*QUOTE_KEYS)), QUOTE_KEYS, "left_semi")
        commit(
            lh,
            store,
            QUOTES,
            upsert(before, source, QUOTE_KEYS),
            changes=lambda _: diff(touched, source, QUOTE_KEYS),
        )
    return store.read(QUOTES)


def land_bars(lh: Lakehouse, parsed: DataFrame, *, tz: str = "UTC", table: str = BARS) -> DataFrame:
    """Insert the first bar seen per ``(symbol, date)`` into ``landing.bars``.

    Bar dates are calendar dates of the epoch seconds in ``tz``.
    """
    store = lh.landing
    source = first_bar_per_day(flatten_bars(parsed, tz))
    if not store.exists(table):
        commit(
            lh,
            store,
            table,
            source,
            log=True,
            changes=lambda w: w.withColumn(CHANGE_TYPE, F.lit(INSERT)),
            partitioning=BAR_PARTITIONING,
        )
    else:
        stored = store.read_touched(table, source)
        append_logged(lh, store, table, insert_missing(stored, source, BAR_KEYS), BAR_KEYS)
    return store.read(table)


def quarantine(lh: Lakehouse, parsed: DataFrame) -> DataFrame:
    """Add this batch's rejected responses to ``landing.quarantine``.

    Keyed on response_id and insert-only, so running a batch again (a retry,
    or a day landed twice) adds nothing twice.
    """
    store = lh.landing
    rows = rejects(parsed)
    if store.exists(QUARANTINE):
        store.append(QUARANTINE, insert_missing(store.read(QUARANTINE), rows, ["response_id"]))
    else:
        store.replace(QUARANTINE, rows)
    return store.read(QUARANTINE)


def land(lh: Lakehouse, responses: DataFrame, *, tz: str = "UTC", quotes: bool = True, bars: bool = True) -> None:
    """The daily landing job over one batch of stored responses."""
    parsed_all = parse_batch(responses)
    quarantine(lh, parsed_all)
    parsed = accepted_quotes(parsed_all)
    if quotes:
        land_quotes(lh, parsed)
    if bars:
        land_bars(lh, parsed, tz=tz)


def land_quotes_daily(lh: Lakehouse, responses: DataFrame) -> DataFrame:
    """Backfill the landing quote table as one run per UTC request day.

    The result is what running :func:`land` once per day in day order gives:
    the table of the last day, and each day's row changes in the change log
    under a version numbered by the day (days since 1970-01-01) and
    committed at the end of that day. Last-quote-wins merges compose, so
    the state after each day is the last quote per symbol up to that day;
    all days are computed in one distributed pass instead of one job per
    day. Per symbol, only one row per request day reaches the window that
    compares consecutive days. A table that exists is merged into.
    """
    store = lh.landing
    parsed_all = parse_batch(responses)
    quarantine(lh, parsed_all)
    day = instant_date("requested_at")
    parsed = accepted_quotes(parsed_all).withColumn("__day", day)
    daily = latest(parsed, ["symbol", "__day"], request_order_desc()).select("__day", *QUOTE_COLUMNS)
    if store.exists(QUOTES):  # its rows come before all days
        daily = daily.unionByName(store.read(QUOTES).withColumn("__day", F.lit(None).cast("date")))
    w = Window.partitionBy(*QUOTE_KEYS).orderBy("__day")
    row = F.struct(*[F.col(c) for c in QUOTE_COLUMNS])
    prev = F.lag(row).over(w)
    steps = daily.select(
        "__day",
        row.alias("__cur"),
        prev.alias("__prev"),
        F.lead("__day").over(w).isNull().alias("__last"),
    )
    unchanged = rows_equal([F.col("__prev")[c] for c in QUOTE_COLUMNS], [F.col("__cur")[c] for c in QUOTE_COLUMNS])

    def image(src: str, kind: str, when):
        return F.when(when, F.struct(*[F.col(src)[c].alias(c) for c in QUOTE_COLUMNS], F.lit(kind).alias(CHANGE_TYPE)))

    first = F.col("__prev").isNull()
    updated = ~first & ~unchanged
    version = F.unix_date("__day").cast("bigint")
    committed = F.timestamp_seconds((F.unix_date("__day") + 1) * 86400 - 1)
    changes = steps.where(F.col("__day").isNotNull()).select(
        version.alias(COMMIT_VERSION),
        committed.alias(COMMIT_TIMESTAMP),
        F.explode(
            F.filter(
                F.array(
                    image("__cur", INSERT, first),
                    image("__prev", PREIMAGE, updated),
                    image("__cur", POSTIMAGE, updated),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("__c"),
    ).select("__c.*", COMMIT_TIMESTAMP, COMMIT_VERSION)
    lh.change_log(store, QUOTES).commit_versions(changes)
    final = steps.filter("__last").select("__cur.*")
    path = store.write_version(QUOTES, final)
    last_day = lh.change_log(store, QUOTES).head()
    props = {CHANGE_LOG: "true"}
    store.publish(QUOTES, path, final, props)
    if last_day is not None:
        store.set_properties(QUOTES, {VERSION: str(last_day[1])})
    return store.read(QUOTES)


RESPONSES = "responses"


def fetch_and_store(lh: Lakehouse, symbols: DataFrame, fetcher, *, partitions: int | None = None) -> DataFrame:
    """Request every symbol from the quote API and append the raw responses
    to ``landing.responses`` before anything parses them, so a task retried
    by Spark cannot make later layers see two different answers."""
    fetched = fetch_responses(symbols, fetcher, partitions=partitions)
    lh.landing.append(RESPONSES, fetched)
    return lh.landing.read(RESPONSES)


#: The answers of the last fetch, and on that table the version that was landed.
ANSWERS = "answers"
LANDED = "tidemark.landed"


def fetch_and_land(lh: Lakehouse, symbols: DataFrame, request: Callable[[DataFrame], DataFrame]) -> None:
    """Request all ``symbols``, store the answers, and land their quotes and bars.

    ``request`` turns symbols into responses: :func:`fetch_responses` with a fetcher, or
    stored ones. Its rows are computed once, into a table, and everything after reads that:
    a repeated task cannot make quotes and bars come from different answers. If a run stops
    before its answers are landed, the next one lands them first.
    """
    land_answers(lh)
    lh.landing.replace(ANSWERS, request(symbols))
    land_answers(lh)


def land_answers(lh: Lakehouse) -> None:
    """Land the stored answers of the last fetch, unless that was done, and add them to all responses."""
    store = lh.landing
    if not store.exists(ANSWERS) or store.properties(ANSWERS).get(LANDED) == str(store.version(ANSWERS)):
        return
    answers = store.read(ANSWERS)
    known = store.read(RESPONSES) if store.exists(RESPONSES) else answers.limit(0)
    store.append(RESPONSES, insert_missing(known, answers, ["response_id"]))
    land(lh, answers)
    store.set_properties(ANSWERS, {LANDED: str(store.version(ANSWERS))})
