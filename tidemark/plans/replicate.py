"""Bronze and silver jobs: full loads and change-stream syncs.

A layer table is loaded in full the first time (or after it was dropped):
the source is copied, or run through the layer's row-wise model, and the
stream position is cleared by pointing the table at a fresh checkpoint
folder. The source position the copy reflects can be recorded, so the
next sync skips the changes the copy already holds.

Later runs read the source's change log as a stream, drain everything
available and apply each micro-batch: the latest change per key decides
(insert or postimage replaces the key's rows, delete removes them). A
batch id already recorded on the table is skipped, so a retried batch
applies nothing twice. The commit that last decided each key is kept beside
the table, so changes that arrive late never undo newer ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.changes import after_position, apply_changes, diff, latest_change
from tidemark.operators.keyed import never_broadcast, upsert
from tidemark.operators.refine import transform_changes
from tidemark.plans.commits import commit
from tidemark.plans.lakehouse import APPLIED_BATCH, POSITION, Lakehouse
from tidemark.schemas import COMMIT_TIMESTAMP, COMMIT_VERSION
from tidemark.sinks.partitioning import Partitioning
from tidemark.sinks.tables import CHECKPOINT, TableStore
from tidemark.streaming.drain import drain, read_parquet_stream


def full_load(
    lh: Lakehouse,
    store: TableStore,
    table: str,
    source: DataFrame,
    *,
    position: tuple[dt.datetime, int] | None = None,
    partitioning: Partitioning | None = None,
) -> DataFrame:
    """Replace ``table`` with ``source``, clear its stream position and record
    the source position the copy reflects (``(commit_timestamp, version)``).

    ``partitioning`` partitions the table (daily bars by month of ``date``),
    so that later merges rewrite only the partitions their changes touch.
    """
    props = {
        CHECKPOINT: lh.fresh_checkpoint(store, table),
        APPLIED_BATCH: "-1",
        POSITION: lh.encode_position(position),
    }
    store.drop(_decided_by(table))
    commit(lh, store, table, source, props=props, partitioning=partitioning)
    return store.read(table)


def _decided_by(table: str) -> str:
    """The table that holds, for every key changed since the full load, the commit that decided it."""
    return f"{table}_decided_by"


def drop_outdated(
    store: TableStore, table: str, changes: DataFrame, keys: Sequence[str], partitions: Sequence[str] | None
) -> DataFrame:
    """``changes`` (one a key) without those older than what their key already got.

    Remembers the commits of the rest, deletes included, before anything is applied. The
    commit that decided a key passes again, so a retried batch is applied in full.
    """
    name, k = _decided_by(table), list(keys)
    commits = [COMMIT_TIMESTAMP, COMMIT_VERSION]
    if not store.exists(name):
        store.replace(name, changes.select(*k, *commits), partitioning=store.partitioning(table))
        return changes
    held = store.read(name) if partitions is None else store.read_partitions(name, partitions)
    known = held.select(*k, F.struct(*commits).alias("__decided_by"))
    newer = F.col("__decided_by").isNull() | (F.struct(*commits) >= F.col("__decided_by"))
    current = changes.join(never_broadcast(known), k, "left").where(newer).select(*changes.columns)
    merged = upsert(held, current, k)
    path = store.write_version(name, merged, partitioning=store.partitioning(name))
    if partitions is None:
        store.publish(name, path, merged)
    else:
        store.publish_partitions(name, path, partitions)
    return current


def apply_batch(
    lh: Lakehouse,
    store: TableStore,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    batch_id: int | None = None,
    *,
    on_existing_insert: str = "overwrite",
) -> bool:
    """Apply one batch of changes to ``table``; returns whether it was applied.

    ``batch_id`` is the id of a stream's micro-batch: one already recorded on the
    table is skipped. A batch without an id is always applied and records none.

    When the table logs its changes, the rows it really changed are logged
    under the new table version; a retried batch is skipped before anything
    is written, so it logs nothing a second time.
    """
    if batch_id is not None and batch_id <= int(store.properties(table).get(APPLIED_BATCH, "-1")):
        return False
    k = list(keys)
    before = store.read(table)
    p = store.partitioning(table)
    touched_parts = None
    if p is not None:
        # Keys include the partitioning date, so a change only ever affects
        # its own partition: read and rewrite just the partitions touched.
        if p.source not in k:
            raise ValueError(f"partition source {p.source} must be one of the keys {k}")
        values = changes.select(p.value().cast("string")).distinct().collect()
        touched_parts = sorted(r[0] for r in values if r[0] is not None)
        before = store.read_partitions(table, touched_parts)
    changes = drop_outdated(store, table, latest_change(changes, k), k, touched_parts)
    new = apply_changes(before, changes, k, on_existing_insert=on_existing_insert)
    touched = never_broadcast(changes.select(*k))

    def logged(written: DataFrame) -> DataFrame:
        return diff(
            before.join(touched, k, "left_semi"), written.join(touched, k, "left_semi"), k
        )

    props = {} if batch_id is None else {APPLIED_BATCH: str(batch_id)}
    attempt = None if batch_id is None else f"{lh.checkpoint(store, table)}/{batch_id}"
    commit(lh, store, table, new, changes=logged, props=props, partitions=touched_parts, attempt=attempt)
    return True


def replay_in_batches(
    lh: Lakehouse,
    store: TableStore,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    period: str = "month",
) -> DataFrame:
    """Catch a table up on a change log one calendar ``period`` (UTC) of
    commit time at a time, oldest first, each batch applied to the result
    of the previous one and written before the next starts.

    Batches cut by commit time respect commit order, so the end state equals
    applying the whole log at once; the point is to bound each batch.
    """
    utc = F.convert_timezone(None, F.lit("UTC"), F.col(COMMIT_TIMESTAMP))
    bucket = F.date_format(F.date_trunc(period, utc), "yyyy-MM-dd HH:mm:ss")
    tagged = changes.withColumn("__batch", bucket)
    periods = [r[0] for r in tagged.select("__batch").distinct().orderBy("__batch").collect()]
    for start in periods:
        batch = tagged.filter(F.col("__batch") == F.lit(start)).drop("__batch")
        apply_batch(lh, store, table, batch, keys)
    return store.read(table)


def sync(
    lh: Lakehouse,
    store: TableStore,
    table: str,
    changes_path: str,
    keys: Sequence[str],
    *,
    model: str | None = None,
    on_existing_insert: str = "overwrite",
    max_files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Apply all available changes at ``changes_path`` (a folder or glob of
    Parquet change rows) to ``table``, checkpointed on the table.

    ``model``, a row-wise select list, turns each change row into a row of
    this table first (the silver models), keeping the change metadata.
    """
    spark = lh.spark
    if not store.exists(table):
        raise ValueError(f"{store.ident(table)} does not exist; run a full load first")
    checkpoint = lh.checkpoint(store, table)
    position = lh.decode_position(store.properties(table).get(POSITION))

    def apply(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch is read several times (touched partitions, keys,
        # rows, logged differences): keep it for the length of the batch.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changes = after_position(batch, position)
            if model is not None:
                # Reduce on the source key first, then run the row-wise model.
                changes = transform_changes(latest_change(changes, keys), model)
            apply_batch(lh, store, table, changes, keys, batch_id, on_existing_insert=on_existing_insert)
        finally:
            batch.unpersist()

    stream = read_parquet_stream(spark, changes_path, schema=schema, max_files_per_trigger=max_files_per_trigger)
    drain(stream, apply, checkpoint)
    spark.catalog.refreshTable(store.ident(table))
    return store.read(table)
