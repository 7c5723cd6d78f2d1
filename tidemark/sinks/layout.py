"""File layout: bounded file sizes, compaction and Z-order clustering.

These change only how rows are spread over files, never the rows. Each
rewrite goes to a new table version, so readers see the old files or the
new ones, and none of them emits change-log rows.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sinks.partitioning import Partitioning
from tidemark.sinks.tables import TableStore

# Partitions are filled to this share of the row target, so that the
# uneven round-robin split rarely spills a partition into a second file.
FILL = 0.9
# Size of compacted files.
FILE_BYTES = 256 << 20
# A clustered table has at least so many files, or its filters could skip none.
LEAST_CLUSTERED = 16
# And so many in each partition, on average.
FILES_IN_PARTITION = 4


def file_count(rows: int, rows_per_file: int) -> int:
    return max(1, math.ceil(rows / (rows_per_file * FILL)))


def sized(df: DataFrame, rows_per_file: int) -> DataFrame:
    """``df`` split into partitions of at most about ``rows_per_file`` rows.

    Written with ``maxRecordsPerFile = rows_per_file`` no file exceeds the
    target, and each partition leaves at most one file below half of it.
    The row count is one extra (cheap, metadata-heavy) pass.
    """
    return df.repartition(file_count(df.count(), rows_per_file))


def sized_write(store: TableStore, table: str, df: DataFrame, rows_per_file: int) -> DataFrame:
    """Replace ``table`` with ``df`` in files of at most ``rows_per_file`` rows."""
    store.replace(table, sized(df, rows_per_file), max_records_per_file=rows_per_file)
    return store.read(table)


def compact(store: TableStore, table: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite ``table`` into fewer files of about ``file_bytes``; rows are unchanged
    and no change rows are logged. Readers switch to the new files at once. A table
    that would not get fewer files stays as it is."""
    files = store.spark.table(store.ident(table)).select("_metadata.file_path", "_metadata.file_size").distinct()
    now = files.agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes")).first()
    partitioned = store.partitioning(table) is not None
    wanted = max(math.ceil((now["bytes"] or 0) / file_bytes), len(store.partitions(table)) if partitioned else 1)
    if wanted < now["files"]:
        rows = store.read(table)
        store.replace(table, rows if partitioned else rows.repartition(wanted))
    return store.read(table)


def fold_small_files(store: TableStore, table: str, file_bytes: int = FILE_BYTES) -> list[str]:
    """Rewrite those partitions of ``table`` that have more files than their size and the
    table's row limit call for; returns their values. Rows stay, and nothing is logged."""
    p, limit = store.partitioning(table), store.rows_per_file(table)
    if p is None:
        compact(store, table, file_bytes)
        return []
    files = store.spark.table(store.ident(table)).groupBy(F.col(p.column).cast("string").alias("part"), "_metadata.file_path", "_metadata.file_size")
    parts = files.agg(F.count("*").alias("rows")).groupBy("part").agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"), F.sum("rows").alias("rows"))
    wanted = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.ceil(F.col("rows") / (limit or 2**62)), F.lit(1))
    crowded = sorted(r["part"] for r in parts.where(F.col("files") > wanted).select("part").collect())
    if crowded:
        path = store.write_version(table, store.read_partitions(table, crowded), partitioning=p)
        store.publish_partitions(table, path, crowded)
    return crowded


def _order_key(df: DataFrame, name: str, shared: int = 0) -> Column:
    """An order-preserving number for a column: days for dates, microseconds
    for timestamps, for text the 6 bytes after the ``shared`` ones that all values begin with."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if isinstance(dtype, T.StringType):
        head = F.rpad(F.hex(F.substring(F.encode(c, "UTF-8"), shared + 1, 6)), 12, "0")
        return F.conv(head, 16, 10).cast("double")
    return c.cast("double")


def _shared_bytes(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """How many bytes all values of each text column begin with: those that its least and greatest share."""
    texts = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    if not texts:
        return {}
    ends = df.agg(*[F.array(F.min(c), F.max(c)).alias(c) for c in texts]).first()
    return {c: len(os.path.commonprefix([(v or "").encode() for v in ends[c]])) for c in texts}


def zorder_key(df: DataFrame, columns: Sequence[str], bits: int = 10, rel_error: float = 0.001) -> DataFrame:
    """Add ``__z``, the Z-order (bit interleaving) of the columns' quantile buckets.

    Each column is mapped to one of ``2**bits`` buckets of about equal row
    count, from approximate quantiles computed in one distributed pass; only
    the bucket bounds reach the driver. NULLs go to bucket 0.
    """
    shared = _shared_bytes(df, columns)
    keyed = df.select("*", *[_order_key(df, c, shared.get(c, 0)).alias(f"__k{i}") for i, c in enumerate(columns)])
    n = 2**bits
    probs = [i / n for i in range(1, n)]
    bounds = keyed.approxQuantile([f"__k{i}" for i in range(len(columns))], probs, rel_error)
    for i, b in enumerate(bounds):
        splits = [-math.inf] + sorted(set(b)) + [math.inf]
        keyed = Bucketizer(
            splits=splits, inputCol=f"__k{i}", outputCol=f"__r{i}", handleInvalid="keep"
        ).transform(keyed.fillna({f"__k{i}": -1.0e300}))
        # Spread the buckets over the full bit width, so that a column with
        # few distinct values still interleaves evenly with the others.
        width = len(splits) - 1
        keyed = keyed.withColumn(f"__b{i}", F.floor(F.col(f"__r{i}") * n / width).cast("bigint"))
    z = F.lit(0).cast("bigint")
    d = len(columns)
    for bit in range(bits):
        for i in range(d):
            b = F.col(f"__b{i}").cast("bigint")
            z = z.bitwiseOR(F.shiftleft(F.shiftright(b, bit).bitwiseAND(F.lit(1)), bit * d + (d - 1 - i)))
    drop = [f"__{p}{i}" for i in range(d) for p in ("k", "r", "b")]
    return keyed.withColumn("__z", z).drop(*drop)


def cluster_by(
    store: TableStore,
    table: str,
    df: DataFrame,
    columns: Sequence[str],
    rows_per_file: int,
    partitioning: Partitioning | None = None,
) -> DataFrame:
    """Replace ``table`` with ``df`` clustered on ``columns`` by Z-order.

    A partitioned table is range-partitioned on its partition and the Z-value together, so
    the order holds within each partition.

    Rows are range-partitioned on the Z-value into files of about
    ``rows_per_file`` rows and sorted inside each file, so every file (and
    Parquet row group) covers a narrow range of every clustering column and
    min/max statistics let filters on any of them skip files. Rows that agree in
    the clustering columns can be split over several files.
    """
    z = zorder_key(df, columns)
    if partitioning is None and store.exists(table):
        partitioning = store.partitioning(table)
    part = [] if partitioning is None else [partitioning.value()]
    size = df.agg(F.count("*"), F.count_distinct(*part) if part else F.lit(1)).first()
    files = max(file_count(size[0], rows_per_file), LEAST_CLUSTERED, FILES_IN_PARTITION * size[1])
    laid_out = z.repartitionByRange(files, *part, "__z", *columns, F.xxhash64(*df.columns)).sortWithinPartitions(*part, "__z", *columns)
    store.replace(table, laid_out.drop("__z"), max_records_per_file=rows_per_file, partitioning=partitioning, laid_out=True)
    return store.read(table)
