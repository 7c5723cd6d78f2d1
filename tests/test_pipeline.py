"""The whole daily run: incremental runs equal one full run, reruns are
harmless, and a dropped layer table is reloaded in full."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import rows
from tidemark.plans import pipeline
from tidemark.plans.lakehouse import Lakehouse
from tidemark.sources.tables import read_table

AS_OF = dt.date(2024, 12, 31)
CUT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def layer_rows(lh):
    return {
        (layer, t): rows(lh.read(layer, t))
        for layer, t in [("landing", "quotes"), ("landing", "bars"), ("bronze", "quotes"), ("bronze", "bars"),
                         ("silver", "prices"), ("silver", "closes"), ("gold", "means")]
    }


def test_two_daily_runs_equal_one_run(spark, small):
    responses = read_table(spark, small, "responses")
    once = Lakehouse.open(spark)
    full = rows(pipeline.daily_refresh(once, responses, AS_OF))

    twice = Lakehouse.open(spark)
    early = F.col("requested_at") < F.lit(CUT)
    pipeline.daily_refresh(twice, responses.filter(early), AS_OF)
    incremental = rows(pipeline.daily_refresh(twice, responses.filter(~early), AS_OF))

    assert incremental == full
    assert layer_rows(twice) == layer_rows(once)


def test_rerun_changes_nothing_and_drop_reloads(spark, small):
    responses = read_table(spark, small, "responses")
    lh = Lakehouse.open(spark)
    first = rows(pipeline.daily_refresh(lh, responses, AS_OF))
    before = layer_rows(lh)
    assert rows(pipeline.daily_refresh(lh, responses, AS_OF)) == first
    assert layer_rows(lh) == before
    lh.bronze.drop("quotes")
    assert rows(pipeline.daily_refresh(lh, responses, AS_OF)) == first
    assert rows(lh.bronze.read("quotes")) == rows(lh.landing.read("quotes"))


def test_new_quotes_reach_silver_after_a_drop(spark, small):
    responses = read_table(spark, small, "responses")
    early = F.col("requested_at") < F.lit(CUT)
    lh = Lakehouse.open(spark)
    pipeline.daily_refresh(lh, responses.filter(early), AS_OF)
    logged = lh.change_log(lh.landing, "quotes").last_version()
    lh.bronze.drop("quotes")
    pipeline.daily_refresh(lh, responses.filter(~early), AS_OF)
    once = Lakehouse.open(spark)
    pipeline.daily_refresh(once, responses, AS_OF)
    assert layer_rows(lh) == layer_rows(once)
    assert lh.change_log(lh.landing, "quotes").last_version() > logged
