"""Drains resume from their checkpoint and never apply a batch twice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import rows
from tidemark.plans import replicate
from tidemark.plans.commits import append_logged, commit
from tidemark.plans.lakehouse import APPLIED_BATCH, Lakehouse
from tidemark.schemas import BAR_KEYS, BAR_PARTITIONING, QUOTE_KEYS
from tidemark.sinks.tables import VERSION

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = (
    "symbol string, name string, currency string, price double, range_52w string, quoted_at timestamp, "
    "_change_type string, _commit_version long, _commit_timestamp timestamp"
)


def change(spark, sym, price, kind, version, hours):
    return spark.createDataFrame(
        [(sym, "n", "BRL", price, "1 - 2", T0, kind, version, T0 + dt.timedelta(hours=hours))], SCHEMA
    )


def test_resume_applies_only_new_files_and_empty_run_changes_nothing(spark):
    lh = Lakehouse.open(spark)
    base = spark.createDataFrame([("A", "n", "BRL", 1.0, "1 - 2", T0)], SCHEMA.rsplit(", _change_type", 1)[0])
    replicate.full_load(lh, lh.bronze, "quotes", base)
    log = f"{lh.root}/log"
    change(spark, "A", 2.0, "update_postimage", 1, 1).write.mode("append").parquet(log)
    replicate.sync(lh, lh.bronze, "quotes", log, QUOTE_KEYS)
    change(spark, "B", 3.0, "insert", 2, 2).write.mode("append").parquet(log)
    after_two = rows(replicate.sync(lh, lh.bronze, "quotes", log, QUOTE_KEYS))
    version = lh.bronze.version("quotes")
    after_three = rows(replicate.sync(lh, lh.bronze, "quotes", log, QUOTE_KEYS))
    assert after_three == after_two
    assert lh.bronze.version("quotes") == version  # the empty run wrote nothing
    assert {(r["symbol"], r["price"]) for r in lh.bronze.read("quotes").collect()} == {("A", 2.0), ("B", 3.0)}


def test_retried_batch_is_skipped_and_logs_nothing_twice(spark):
    lh = Lakehouse.open(spark)
    base = spark.createDataFrame([("A", "n", "BRL", 1.0, "1 - 2", T0)], SCHEMA.rsplit(", _change_type", 1)[0])
    replicate.full_load(lh, lh.bronze, "quotes", base)
    lh.bronze.set_properties("quotes", {"tidemark.changeLog": "true"})
    batch = change(spark, "A", 2.0, "update_postimage", 1, 1)
    assert replicate.apply_batch(lh, lh.bronze, "quotes", batch, QUOTE_KEYS, 0)
    logged = lh.change_log(lh.bronze, "quotes").read().count()
    assert not replicate.apply_batch(lh, lh.bronze, "quotes", batch, QUOTE_KEYS, 0)
    assert lh.change_log(lh.bronze, "quotes").read().count() == logged == 2
    assert lh.bronze.properties("quotes")[APPLIED_BATCH] == "0"


def test_full_load_position_skips_copied_changes(spark):
    lh = Lakehouse.open(spark)
    snapshot = spark.createDataFrame([("A", "n", "BRL", 5.0, "1 - 2", T0)], SCHEMA.rsplit(", _change_type", 1)[0])
    replicate.full_load(lh, lh.bronze, "quotes", snapshot, position=(T0 + dt.timedelta(hours=1), 1))
    log = f"{lh.root}/log"
    change(spark, "A", 4.0, "delete", 1, 1).write.mode("append").parquet(log)  # already in the copy
    change(spark, "C", 6.0, "insert", 2, 2).write.mode("append").parquet(log)
    out = replicate.sync(lh, lh.bronze, "quotes", log, QUOTE_KEYS)
    assert sorted(r["symbol"] for r in out.collect()) == ["A", "C"]
    assert out.filter(F.col("symbol") == "A").first()["price"] == 5.0


def test_a_sync_after_a_replay_applies_its_changes(spark):
    lh = Lakehouse.open(spark)
    base = spark.createDataFrame([("A", "n", "BRL", 1.0, "1 - 2", T0)], SCHEMA.rsplit(", _change_type", 1)[0])
    replicate.full_load(lh, lh.bronze, "quotes", base)
    replicate.replay_in_batches(lh, lh.bronze, "quotes", change(spark, "A", 3.0, "update_postimage", 1, 1), QUOTE_KEYS)
    log = f"{lh.root}/log"
    change(spark, "A", 99.0, "update_postimage", 2, 2).write.parquet(log)
    assert replicate.sync(lh, lh.bronze, "quotes", log, QUOTE_KEYS).first()["price"] == 99.0


def dated(spark, *days):
    return spark.createDataFrame([("A", day, 1.0) for day in days], "symbol string, date date, close double")


def test_a_repeated_append_adds_nothing_twice(spark):
    lh, day = Lakehouse.open(spark), T0.date()
    commit(lh, lh.landing, "bars", dated(spark, day), log=True, partitioning=BAR_PARTITIONING)
    more = dated(spark, day + dt.timedelta(days=1), day + dt.timedelta(days=2))
    version = append_logged(lh, lh.landing, "bars", more, BAR_KEYS)
    lh.landing.set_properties("bars", {VERSION: str(version - 1)})  # as if stopped before the version was stored
    append_logged(lh, lh.landing, "bars", more.limit(0), BAR_KEYS)
    assert lh.landing.read("bars").count() == 3
    assert lh.change_log(lh.landing, "bars").read().count() == 2


def test_rows_without_a_date_are_published(spark):
    lh = Lakehouse.open(spark)
    replicate.full_load(lh, lh.bronze, "bars", dated(spark, T0.date()), partitioning=BAR_PARTITIONING)
    undated = dated(spark, None).selectExpr("*", "'insert' _change_type", "1L _commit_version", "timestamp'2024-01-02' _commit_timestamp")
    replicate.apply_batch(lh, lh.bronze, "bars", undated, BAR_KEYS)
    assert {r["date"] for r in lh.bronze.read("bars").collect()} == {None, T0.date()}


def test_late_deliveries_never_undo_newer_changes(spark):
    base = spark.createDataFrame([("A", "n", "BRL", 1.0, "1 - 2", T0)], SCHEMA.rsplit(", _change_type", 1)[0])
    files = [
        change(spark, "A", 2.0, "update_postimage", 1, 1).union(change(spark, "B", 5.0, "insert", 1, 1)),
        change(spark, "B", 5.0, "delete", 2, 2),
        change(spark, "A", 3.0, "update_postimage", 3, 3),
    ]
    for order in ([0, 1, 2], [2, 1, 0], [1, 2, 0]):
        lh = Lakehouse.open(spark)
        replicate.full_load(lh, lh.bronze, "quotes", base)
        for i in order:
            files[i].write.mode("append").parquet(f"{lh.root}/log")
            found = replicate.sync(lh, lh.bronze, "quotes", f"{lh.root}/log", QUOTE_KEYS)
        assert [(r["symbol"], r["price"]) for r in found.collect()] == [("A", 3.0)]


def test_a_stop_between_two_partition_swaps_loses_no_logged_change(spark, monkeypatch):
    lh = Lakehouse.open(spark)
    days = [dt.date(2024, 1, 5), dt.date(2024, 2, 5)]
    replicate.full_load(lh, lh.bronze, "bars", dated(spark, *days), partitioning=BAR_PARTITIONING)
    lh.bronze.set_properties("bars", {"tidemark.changeLog": "true"})
    batch = dated(spark, *days).selectExpr("symbol", "date", "2D close", "'update_postimage' _change_type", "1L _commit_version", "timestamp'2024-03-01' _commit_timestamp")
    swap = lh.bronze.publish_partitions

    def stop_half_way(table, path, touched, props=None):
        if table != "bars":
            return swap(table, path, touched, props)
        spark.sql(f"ALTER TABLE {lh.bronze.ident(table)} PARTITION (_month = '{touched[0]}') SET LOCATION '{path}/_month={touched[0]}'")
        raise RuntimeError("stopped")

    monkeypatch.setattr(lh.bronze, "publish_partitions", stop_half_way)
    with pytest.raises(RuntimeError, match="stopped"):
        replicate.apply_batch(lh, lh.bronze, "bars", batch, BAR_KEYS, 0)
    monkeypatch.undo()
    assert replicate.apply_batch(lh, lh.bronze, "bars", batch, BAR_KEYS, 0)
    assert [r["close"] for r in lh.bronze.read("bars").collect()] == [2.0, 2.0]
    assert lh.change_log(lh.bronze, "bars").read().count() == 4  # both images of both rows


def test_a_replaced_table_is_never_dropped(spark, monkeypatch):
    lh = Lakehouse.open(spark)
    replicate.full_load(lh, lh.bronze, "bars", dated(spark, dt.date(2024, 1, 5), dt.date(2024, 2, 5)), partitioning=BAR_PARTITIONING)
    monkeypatch.setattr(lh.bronze, "_create", None)  # would fail if called
    lh.bronze.replace("bars", dated(spark, dt.date(2024, 2, 6), dt.date(2024, 3, 5)))
    assert sorted(r["date"].month for r in lh.bronze.read("bars").collect()) == [2, 3]


def test_later_batches_of_a_replay_broadcast_no_stored_commits(spark):
    lh = Lakehouse.open(spark)
    first, later = (change(spark, "A", 2.0 + n, "update_postimage", n, n) for n in (1, 2))
    replicate.full_load(lh, lh.bronze, "quotes", first.drop("_change_type", "_commit_version", "_commit_timestamp"))
    replicate.replay_in_batches(lh, lh.bronze, "quotes", first, QUOTE_KEYS)
    current = replicate.drop_outdated(lh.bronze, "quotes", later, QUOTE_KEYS, None)
    assert "Broadcast" not in current._jdf.queryExecution().executedPlan().toString()
    assert current.count() == 1
