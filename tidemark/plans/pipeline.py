"""The whole daily run and the nightly catch-up, layer after layer.

Each layer job finishes (its stream drained and awaited, its table
published) before the next starts, so no layer reads a half-written one.

- bronze mirrors landing: a full copy the first time, otherwise the landing
  change log applied by key;
- silver runs the row-wise models over bronze: a full build the first
  time, otherwise bronze's change log carried through the same model;
- gold is rebuilt in full from silver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from tidemark.operators.reports import DEFAULT_HORIZONS

from tidemark.operators.refine import load_model, run_model
from tidemark.plans import gold, landing, replicate
from tidemark.plans.lakehouse import Lakehouse
from tidemark.schemas import BAR_COLUMNS, BAR_KEYS, BAR_PARTITIONING, QUOTE_KEYS
from tidemark.sinks.tables import CHANGE_LOG

# On a silver table: the load of its bronze table that it was built from.
SOURCE_LOAD = "tidemark.sourceLoad"

# (bronze table, silver table, model, keys, partition columns)
SILVER_TABLES = (
    ("quotes", "prices", "prices", QUOTE_KEYS, None),
    ("bars", "closes", "closes", BAR_KEYS, BAR_PARTITIONING),
)


def mirror_to_bronze(
    lh: Lakehouse, table: str, keys: list[str], source: DataFrame | None = None, partitioning=None
) -> DataFrame:
    """Bring ``bronze.<table>`` up to date with ``landing.<table>``.

    Absent: copy the landing table (or ``source``) and record the landing
    log's head, so the next sync starts after it. Present: apply the landing
    change log. Bronze logs its own changes for silver.
    """
    log = lh.change_log(lh.landing, table)
    if not lh.bronze.exists(table):
        src = source if source is not None else lh.landing.read(table)
        out = replicate.full_load(lh, lh.bronze, table, src, position=log.head(), partitioning=partitioning)
        lh.bronze.set_properties(table, {CHANGE_LOG: "true"})
        return out
    schema = log.schema_for(lh.landing.read(table).schema)
    return replicate.sync(lh, lh.bronze, table, log.path, keys, schema=schema)


def standardize_to_silver(
    lh: Lakehouse, bronze_table: str, silver_table: str, model: str, keys: list[str], partitioning=None
) -> DataFrame:
    """Bring ``silver.<silver_table>`` up to date with ``bronze.<bronze_table>``
    through the row-wise ``model``.

    It is built in full the first time, and again after the bronze table was
    loaded anew: such a load is not in bronze's change log.
    """
    select_list = load_model(model)
    log = lh.change_log(lh.bronze, bronze_table)
    load = lh.checkpoint(lh.bronze, bronze_table)  # every full load starts a new one
    if not lh.silver.exists(silver_table) or lh.silver.properties(silver_table).get(SOURCE_LOAD, load) != load:
        built = run_model(lh.bronze.read(bronze_table), select_list)
        replicate.full_load(lh, lh.silver, silver_table, built, position=log.head(), partitioning=partitioning)
        lh.silver.set_properties(silver_table, {SOURCE_LOAD: load})
        return lh.silver.read(silver_table)
    if not log.exists():
        return lh.silver.read(silver_table)
    schema = log.schema_for(lh.bronze.read(bronze_table).schema)
    return replicate.sync(lh, lh.silver, silver_table, log.path, keys, model=select_list, schema=schema)


def refresh_silver_and_gold(lh: Lakehouse, as_of) -> DataFrame:
    for bronze_table, silver_table, model, keys, parts in SILVER_TABLES:
        standardize_to_silver(lh, bronze_table, silver_table, model, keys, parts)
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    recent = lh.silver.read_since("closes", day - dt.timedelta(days=max(DEFAULT_HORIZONS)))
    return gold.rebuild(lh, lh.silver.read("closes"), lh.silver.read("prices"), day, recent_closes=recent)


def daily_refresh(lh: Lakehouse, responses: DataFrame, as_of) -> DataFrame:
    """Land a batch of responses and carry it through bronze, silver and gold;
    returns the deviation report."""
    landing.land(lh, responses)
    return refresh_from_landing(lh, as_of)


def refresh_from_landing(lh: Lakehouse, as_of) -> DataFrame:
    """Bring bronze, silver and gold up to date with the landing tables. A bronze table that
    is missing is loaded in full, and the later layers are rebuilt from it."""
    mirror_to_bronze(lh, "quotes", QUOTE_KEYS)
    landed = lh.landing.read("bars").select(*BAR_COLUMNS)
    mirror_to_bronze(lh, "bars", BAR_KEYS, source=landed, partitioning=BAR_PARTITIONING)
    return refresh_silver_and_gold(lh, as_of)


def catch_up_from_changes(
    lh: Lakehouse,
    quote_changes_path: str,
    bar_changes_path: str,
    as_of,
) -> DataFrame:
    """Apply pending change logs to existing bronze tables, carry the changes
    through silver and rebuild gold; returns the deviation report."""
    for table, path, keys in (("quotes", quote_changes_path, QUOTE_KEYS), ("bars", bar_changes_path, BAR_KEYS)):
        if lh.bronze.properties(table).get(CHANGE_LOG) != "true":
            lh.bronze.set_properties(table, {CHANGE_LOG: "true"})
        replicate.sync(lh, lh.bronze, table, path, keys)
    return refresh_silver_and_gold(lh, as_of)
