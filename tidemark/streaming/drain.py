"""Micro-batch drains: stream everything available into a batch function, then stop.

A drain is a Structured Streaming query with ``trigger(availableNow=True)``,
a checkpoint location and ``foreachBatch``. It processes all input present
when it starts, records its position in the checkpoint, stops, and is then
awaited so that its errors surface in the caller and a later layer never
reads a table before the earlier one finished.

The batch function may run twice for one batch id (a failure after the
table write but before the checkpoint commit). Callers make it idempotent
by recording the batch id on the target together with their write.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

BatchFn = Callable[[DataFrame, int], None]


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, for file streams over a single file.

    File stream sources list a folder or a glob; ``/d/name.parquet`` becomes
    ``/d/[n]ame.parquet``, which matches that one file.
    """
    head, _, name = path.rstrip("/").rpartition("/")
    if not name or name[0] in "[*?{":
        return path
    return f"{head}/[{name[0]}]{name[1:]}"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    *,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over Parquet files at ``path`` (a folder or a glob).

    Streams need a declared schema: pass it when it is known (a change log
    written by this package), otherwise it is read from the files present now.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def drain(stream: DataFrame, batch_fn: BatchFn, checkpoint: str, *, name: str | None = None) -> StreamingQuery:
    """Run ``batch_fn`` over all available input of ``stream``, checkpointed
    at ``checkpoint``; wait for the query to stop and raise its error if any."""
    writer = stream.writeStream.trigger(availableNow=True).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.foreachBatch(batch_fn).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {name or query.id} failed") from error
    return query
