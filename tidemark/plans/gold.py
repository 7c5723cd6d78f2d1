"""Gold job: rebuild the trailing-means and deviation reports in full.

The means are computed once, written, and read back to build the
deviations, so the closes are aggregated a single time per run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from pathlib import Path
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.refine import load_model, run_model
from tidemark.operators.reports import DEFAULT_HORIZONS, deviations, trailing_means
from tidemark.plans import replicate
from tidemark.plans.commits import commit
from tidemark.plans.lakehouse import Lakehouse
from tidemark.schemas import BAR_COLUMNS, BAR_KEYS, BAR_PARTITIONING, CHANGE_TYPE, COMMIT_VERSION, DELETE, INSERT
from tidemark.sinks.tables import CHANGE_LOG

MEANS = "means"
DEVIATIONS = "deviations"


def rebuild(
    lh: Lakehouse,
    closes: DataFrame,
    prices: DataFrame,
    as_of,
    horizons: Sequence[int] = DEFAULT_HORIZONS,
    *,
    recent_closes: DataFrame | None = None,
) -> DataFrame:
    """Replace ``gold.means`` and ``gold.deviations``; return the deviations by symbol.

    ``recent_closes`` may hold the closes of the longest window only, read
    with partition pruning; ``closes`` then only supplies the symbol list.
    """
    store = lh.gold
    commit(lh, store, MEANS, trailing_means(closes, as_of, horizons, recent=recent_closes))
    report = deviations(store.read(MEANS), prices, ordered=False)
    commit(lh, store, DEVIATIONS, report)
    return store.read(DEVIATIONS).orderBy("symbol")


def run_sql_file(lh: Lakehouse, path: str | Path) -> DataFrame:
    """Run a file with one SQL query and keep its result as the gold table named after the file.

    The query names stored tables in braces, as in ``FROM {deviations} d JOIN {listings} l``;
    each is looked up in gold, silver, bronze and landing, in this order. Joins and
    aggregates are welcome: the table is rebuilt in full on every run.
    """
    path = Path(path)
    query = path.read_text()
    names = {name for _, name, _, _ in Formatter().parse(query) if name}
    result = lh.spark.sql(query, **{name: lh.find(name).read(name) for name in names})
    commit(lh, lh.gold, path.stem, result)
    return lh.gold.read(path.stem)


#: How many bars the bronze table holds for each symbol.
SYMBOL_ROWS = "symbol_rows"


def means_from_changes(lh: Lakehouse, changes: DataFrame, as_of: dt.date, horizons: Sequence[int] = DEFAULT_HORIZONS) -> DataFrame:
    """Apply a batch of bar changes to the bronze bars and bring ``gold.means`` up to date.

    Equals a rebuild from all bars, but reads only the months that the batch touches and those
    inside the longest horizon. Symbols whose bars are all older keep their row: the count
    of each symbol's bars is carried on from the logged inserts and deletes.
    """
    store, log = lh.bronze, lh.change_log(lh.bronze, "bars")
    if not store.exists("bars"):
        empty = changes.select(*BAR_COLUMNS).limit(0)
        replicate.full_load(lh, store, "bars", empty, partitioning=BAR_PARTITIONING)
        store.set_properties("bars", {CHANGE_LOG: "true"})
        lh.silver.replace(SYMBOL_ROWS, empty.select("symbol", F.lit(0).cast("long").alias("rows")))
    replicate.apply_batch(lh, store, "bars", changes, BAR_KEYS)
    counts = lh.silver.read(SYMBOL_ROWS)
    if log.exists():
        logged = log.read().where(F.col(COMMIT_VERSION) == store.version("bars"))
        step = F.when(F.col(CHANGE_TYPE) == INSERT, 1).when(F.col(CHANGE_TYPE) == DELETE, -1).otherwise(0)
        counts = counts.unionByName(logged.select("symbol", step.cast("long").alias("rows")))
    counts = counts.groupBy("symbol").agg(F.sum("rows").alias("rows")).where("rows > 0")
    lh.silver.replace(SYMBOL_ROWS, counts)
    recent = run_model(store.read_since("bars", as_of - dt.timedelta(days=max(horizons))), load_model("closes"))
    commit(lh, lh.gold, MEANS, trailing_means(lh.silver.read(SYMBOL_ROWS), as_of, horizons, recent=recent))
    return lh.gold.read(MEANS)
