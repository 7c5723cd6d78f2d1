"""Write a new table version, log the row changes it makes, then publish it.

The order makes a retried write safe: the change log folder of version N is
written before the table points at version N, and writing it again replaces
it. A reader of the table never sees changes that are not logged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.keyed import insert_missing
from tidemark.plans.lakehouse import Lakehouse
from tidemark.schemas import CHANGE_TYPE, COMMIT_VERSION, INSERT
from tidemark.sinks.partitioning import Partitioning
from tidemark.sinks.layout import fold_small_files
from tidemark.sinks.tables import CHANGE_LOG, FOLD_FILES, ROWS_PER_FILE, VERSION, TableStore

ChangesFn = Callable[[DataFrame], DataFrame]

# On a table: the write whose changes were logged last, whether or not it was published.
LOGGED = "tidemark.logged"
# On a table: the name of the batch that was added last.
ADDED = "tidemark.added"


def next_version(lh: Lakehouse, store: TableStore, table: str) -> int:
    """The version the next write makes. A table created again after a drop goes
    on from its old change log, whose folders stay as they are."""
    return (store.version(table) if store.exists(table) else lh.change_log(store, table).last_version()) + 1


def logs_changes(store: TableStore, table: str) -> bool:
    return store.exists(table) and store.properties(table).get(CHANGE_LOG) == "true"


def commit(
    lh: Lakehouse,
    store: TableStore,
    table: str,
    new: DataFrame,
    *,
    changes: ChangesFn | None = None,
    log: bool | None = None,
    props: dict[str, str] | None = None,
    max_records_per_file: int | None = None,
    partitioning: Partitioning | None = None,
    partitions: Sequence[str] | None = None,
    attempt: str | None = None,
) -> int:
    """Replace ``table`` with ``new``; ``changes(written)`` gives the rows to log.

    ``log`` turns change logging on for a new table (like enabling a change
    data feed); by default an existing table's setting is kept.
    ``partitioning`` partitions a new table. With ``partitions``, ``new``
    holds only the rows of those partitions of a partitioned table and only
    they are swapped; the other partitions are not rewritten.

    ``attempt`` names the write, so that a retry knows it again. If the write stopped
    after its changes were logged, the table may hold a part of it already, and what
    the retry would log is only the rest: the log stays as it is then.
    """
    log = logs_changes(store, table) if log is None else log
    if store.exists(table):
        partitioning = store.partitioning(table)
    path = store.write_version(table, new, max_records_per_file=max_records_per_file, partitioning=partitioning)
    written = store.read_version(path, new.schema, partitioning)
    version = next_version(lh, store, table)
    retried = attempt is not None and store.properties(table).get(LOGGED) == f"{attempt}@{version}"
    if log and changes is not None and not retried:
        lh.change_log(store, table).commit(changes(written), version)
        if attempt is not None:
            store.set_properties(table, {LOGGED: f"{attempt}@{version}"})
    all_props = {VERSION: str(version), **(props or {})}
    if log:
        all_props[CHANGE_LOG] = "true"
    if partitions is not None and store.exists(table):
        store.publish_partitions(table, path, partitions, all_props)
    else:
        store.publish(table, path, new, all_props, partitioning)
    return version


def set_flags(store: TableStore, table: str, *, log_changes: bool = False, rows_per_file: int | None = None, fold_files: bool = False) -> None:
    """Store with an existing table how every later write has to treat it."""
    flags = {CHANGE_LOG: str(log_changes).lower(), ROWS_PER_FILE: str(rows_per_file or ""), FOLD_FILES: str(fold_files).lower()}
    store.set_properties(table, flags)


def append_batch(lh: Lakehouse, store: TableStore, table: str, rows: DataFrame, batch: str) -> int:
    """Add all ``rows`` to ``table``, repeats included, as the table's flags say.

    ``batch`` names the rows: a batch that was added already is left out, so a job can be
    run again. Rows are logged before they are added; folding files logs nothing.
    """
    if store.properties(table).get(ADDED) == batch:
        return store.version(table)
    if logs_changes(store, table):
        version = next_version(lh, store, table)
        log = lh.change_log(store, table)
        log.commit(rows.withColumn(CHANGE_TYPE, F.lit(INSERT)), version)
        rows = log.read().filter(F.col(COMMIT_VERSION) == version).select(*rows.columns)
    store.append(table, rows, {ADDED: batch})
    if store.properties(table).get(FOLD_FILES) == "true":
        fold_small_files(store, table)
    return store.version(table)


def append_logged(
    lh: Lakehouse,
    store: TableStore,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
) -> int:
    """Append ``rows`` to an existing table, logged as inserts first.

    The rows are computed once: when the table logs changes, the appended rows are read
    back from the log folder just written. If that version's folder was there before, an
    earlier attempt stopped half-way. It is finished first, from its own complete log, and
    only what ``rows`` still adds by ``keys`` becomes a version of its own.
    """
    if not logs_changes(store, table):
        return store.append(table, rows)
    log, columns = lh.change_log(store, table), rows.columns
    version = store.version(table) + 1

    def logged() -> DataFrame:
        return log.read().filter(F.col(COMMIT_VERSION) == version).select(*columns)

    if log.last_version() >= version:
        store.append(table, insert_missing(store.read_touched(table, logged()), logged(), keys))
        rows = insert_missing(store.read_touched(table, rows), rows, keys)
        version += 1
    log.commit(rows.withColumn(CHANGE_TYPE, F.lit(INSERT)), version)
    return store.append(table, logged())
