"""Lakehouses that outlive their session, flagged tables, folded logs, and answers that are fetched once."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import rows
from tidemark.operators import changes as cdc
from tidemark.plans import landing, pipeline
from tidemark.plans.commits import append_batch, append_logged, commit, set_flags
from tidemark.plans.lakehouse import Lakehouse
from tidemark.schemas import BAR_KEYS, BAR_PARTITIONING
from tidemark.session import new_run_id, shared_root
from tidemark.sources.fetch import fetch_responses, recorded_answers
from tidemark.sources.tables import read_table

AS_OF = dt.date(2024, 12, 31)
CUT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
LAYERS = [("landing", "quotes"), ("landing", "bars"), ("bronze", "quotes"), ("bronze", "bars"), ("silver", "closes"), ("gold", "means")]


def forget(spark, lh):
    """What the end of a session does to Spark's default catalog."""
    for store in lh.stores.values():
        for table in spark.catalog.listTables(store.database):
            spark.sql(f"DROP TABLE {store.ident(table.name)}")


def test_two_processes_equal_one_run(spark, small, tmp_path):
    responses, name = read_table(spark, small, "responses"), f"kept_{new_run_id()}"
    early = F.col("requested_at") < F.lit(CUT)
    responses.where(early).write.parquet(f"{tmp_path}/responses.parquet")
    settings = f"--conf spark.checkpoint.dir={shared_root(spark)} --conf spark.sql.shuffle.partitions=8 pyspark-shell"
    command = [sys.executable, "-m", "tidemark", "daily_refresh", str(tmp_path), "--lakehouse", name]
    run = {"env": os.environ | {"PYSPARK_SUBMIT_ARGS": settings}, "cwd": Path(__file__).parents[1], "capture_output": True, "text": True}
    refused = subprocess.run(command, **run)
    assert refused.returncode and "no lakehouse is stored" in refused.stderr
    subprocess.run([*command, "--create"], check=True, **run)

    lh = Lakehouse.open(spark, name)
    report = rows(pipeline.daily_refresh(lh, responses.where(~early), AS_OF))
    once = Lakehouse.open(spark)
    assert report == rows(pipeline.daily_refresh(once, responses, AS_OF))
    assert all(rows(lh.read(*table)) == rows(once.read(*table)) for table in LAYERS)


def test_an_unknown_name_is_refused(spark):
    with pytest.raises(ValueError, match="no lakehouse is stored"):
        Lakehouse.open(spark, "never_made")


def dated(spark, *days):
    return spark.createDataFrame([("A", dt.date.fromisoformat(day), 1.0) for day in days], "symbol string, date date, close double")


def test_partitions_and_properties_come_back(spark):
    name = f"kept_{new_run_id()}"
    store = Lakehouse.open(spark, name, create=True).bronze
    store.replace("bars", dated(spark, "2024-01-05", "2024-02-05", "2024-03-05"), partitioning=BAR_PARTITIONING)
    path = store.write_version("bars", dated(spark, "2024-02-06"), partitioning=BAR_PARTITIONING)
    store.publish_partitions("bars", path, ["2024-01-01", "2024-02-01"], {"tidemark.x": "1"})  # January is gone
    store.append("bars", dated(spark, "2024-04-05"))
    store.replace("old", dated(spark, "2024-01-05"))
    store.drop("old")
    found, version = rows(store.read("bars")), store.version("bars")
    forget(spark, Lakehouse.open(spark, name))
    again = Lakehouse.open(spark, name).bronze
    assert rows(again.read("bars")) == found and len(found) == 3
    assert again.version("bars") == version and again.properties("bars")["tidemark.x"] == "1"
    assert not again.exists("old")


def test_an_append_stopped_half_way_keeps_its_log_whole(spark):
    lh = Lakehouse.open(spark)
    store = lh.landing
    commit(lh, store, "bars", dated(spark, "2024-01-05"), log=True, partitioning=BAR_PARTITIONING)
    version = store.version("bars") + 1
    first = dated(spark, "2024-01-06", "2024-01-07")
    lh.change_log(store, "bars").commit(first.withColumn("_change_type", F.lit("insert")), version)
    store.append("bars", dated(spark, "2024-01-06"))  # as if stopped after a part of the rows had arrived
    store.set_properties("bars", {"tidemark.version": str(version - 1)})
    append_logged(lh, store, "bars", dated(spark, "2024-01-07", "2024-01-08"), BAR_KEYS)
    days = sorted(r["date"].day for r in store.read("bars").collect())
    logged = sorted((r["date"].day, r["_commit_version"] - version) for r in lh.change_log(store, "bars").read().collect())
    assert days == [5, 6, 7, 8] and logged == [(6, 0), (7, 0), (8, 1)]


def test_flags_decide_on_logs_and_files_but_not_on_rows(spark):
    lh = Lakehouse.open(spark)
    store, batches = lh.bronze, [dated(spark, *[f"2024-0{m}-{d:02}" for d in range(1, 21)]) for m in (1, 1, 2, 2, 2)]
    for table in ("plain", "flagged"):
        store.replace(table, batches[0].limit(0), partitioning=BAR_PARTITIONING)
        for i, batch in enumerate(batches):
            if i == 2 and table == "flagged":
                set_flags(store, table, log_changes=True, rows_per_file=15, fold_files=True)
            append_batch(lh, store, table, batch.repartition(4), f"batch {i}")
            append_batch(lh, store, table, batch, f"batch {i}")  # run again
    assert rows(store.read("flagged")) == rows(store.read("plain")) and store.read("flagged").count() == 100
    files = spark.table(store.ident("flagged")).where("date >= '2024-02-01'").groupBy("_metadata.file_path").count().collect()
    assert len(files) == 4 and max(f["count"] for f in files) <= 15  # 60 rows
    log = lh.change_log(store, "flagged").read()
    assert log.groupBy("_commit_version").count().select("count").collect() == [(20,)] * 3
    assert not lh.change_log(store, "plain").exists()


@pytest.mark.parametrize("days_later", [0, 1, 40, 400])
def test_a_folded_log_leads_to_the_same_tables(spark, odd, days_later):
    log = read_table(spark, odd, "bar_changes")
    folded, at = cdc.fold(log, BAR_KEYS, CUT), CUT + dt.timedelta(days=days_later)
    assert folded.count() < log.count()
    state = [rows(cdc.snapshot(cdc.at_or_before(each, timestamp=at), BAR_KEYS)) for each in (log, folded)]
    assert state[0] == state[1]


def test_answers_are_fetched_once_and_landed_after_a_stop(spark, small, monkeypatch):
    lh, stored = Lakehouse.open(spark), read_table(spark, small, "responses")
    listings = read_table(spark, small, "listings")
    monkeypatch.setattr(landing, "land", lambda *_: 1 / 0)  # stopped after the answers were stored
    with pytest.raises(ZeroDivisionError):
        landing.fetch_and_land(lh, listings, lambda symbols: recorded_answers(symbols, stored))
    monkeypatch.undo()
    assert not lh.landing.exists("quotes")
    landing.land_answers(lh)
    landed = rows(lh.landing.read("bars"))
    landing.land_answers(lh)
    assert rows(lh.landing.read("bars")) == landed and landed
    assert lh.landing.read("responses").count() == lh.landing.read("answers").count() == listings.count()


def test_a_failed_request_stops_no_other(spark):
    def fetch(symbol):
        return (200, "{}") if symbol == "A" else 1 / 0

    answers = fetch_responses(spark.createDataFrame([("A",), ("B",)], "symbol string"), fetch, partitions=1)
    assert sorted((r["symbol"], r["status"]) for r in answers.collect()) == [("A", 200), ("B", 503)]
