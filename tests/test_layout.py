"""File layout rewrites keep rows and bound or cluster files."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import rows
from tidemark.plans.lakehouse import Lakehouse
from tidemark.schemas import BAR_PARTITIONING
from tidemark.sinks import layout


def files_of(store, table):
    return sorted(glob.glob(store.location(table).replace("file:", "") + "/*.parquet"))


def test_sized_write_bounds_rows_per_file(spark):
    lh = Lakehouse.open(spark)
    df = spark.range(10_000).select(F.col("id"), (F.col("id") % 7).alias("g"))
    out = layout.sized_write(lh.bronze, "t", df.repartition(13), rows_per_file=1_000)
    counts = [pq.ParquetFile(f).metadata.num_rows for f in files_of(lh.bronze, "t")]
    assert sum(counts) == 10_000 and max(counts) <= 1_000
    assert len(counts) <= 2 * layout.file_count(10_000, 1_000)
    assert rows(out) == rows(df)


def test_zorder_clusters_both_columns(spark):
    lh = Lakehouse.open(spark)
    df = spark.range(20_000).select(
        F.concat(F.lit("S"), F.lpad((F.col("id") % 50).cast("string"), 3, "0")).alias("symbol"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") / 50).cast("int")).alias("date"),
        F.col("id"),
    )
    out = layout.cluster_by(lh.bronze, "z", df, ["symbol", "date"], rows_per_file=1_000)
    assert rows(out) == rows(df)
    spans = []
    for f in files_of(lh.bronze, "z"):
        t = pq.read_table(f, columns=["symbol", "date"]).to_pandas()
        spans.append((t["symbol"].nunique(), (t["date"].max() - t["date"].min()).days))
    # Every file covers far fewer than all 50 symbols and 400 days.
    assert max(s for s, _ in spans) < 50 and max(d for _, d in spans) < 400


def test_compaction_makes_fewer_files_or_none(spark):
    lh = Lakehouse.open(spark)
    df = spark.range(1_000).withColumn("g", F.col("id") % 7)
    lh.bronze.replace("c", df.repartition(12))
    assert rows(layout.compact(lh.bronze, "c")) == rows(df)
    assert len(files_of(lh.bronze, "c")) == 1
    layout.compact(lh.bronze, "c", file_bytes=100)
    assert len(files_of(lh.bronze, "c")) == 1


def test_texts_with_a_long_common_beginning_cluster(spark):
    df = spark.range(1_000).select(F.format_string("a-long-common-beginning-%04d", "id").alias("k"))
    assert layout.zorder_key(df, ["k"]).select("__z").distinct().count() > 100


def test_files_of_a_partitioned_table_are_narrow_in_symbol_and_date(spark):
    lh = Lakehouse.open(spark)
    df = spark.range(30_000).select(
        F.format_string("S%03d", F.col("id") % 50).alias("symbol"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 182).cast("int")).alias("date"),
    )
    out = layout.cluster_by(lh.bronze, "bars", df, ["symbol", "date"], rows_per_file=1_000, partitioning=BAR_PARTITIONING)
    assert rows(out) == rows(df)
    files = spark.table(lh.bronze.ident("bars")).groupBy("_metadata.file_path").agg(
        F.count_distinct("symbol").alias("symbols"), F.count_distinct("date").alias("days"), F.count_distinct("_month").alias("months")
    ).collect()
    assert {f["months"] for f in files} == {1} and len(files) >= 24
    # Chosen at random, a file's symbols and days would be nearly all 50 and 30 of its month.
    assert sum(f["symbols"] * f["days"] for f in files) / len(files) < 50 * 30 / 3
