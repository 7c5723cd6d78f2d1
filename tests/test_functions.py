"""Column helpers: results never depend on the session time zone, and
rounding is exact and half away from zero."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from tidemark.functions import epoch_seconds_to_date, instant_date, percent_deviation, rounded_mean, time_of_day
from tidemark.functions.time import parse_instant

INSTANT = dt.datetime(2024, 3, 31, 1, 0, 30, 750000, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("session_tz", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_dates_and_times_ignore_the_session_zone(spark, session_tz):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_tz)
    try:
        df = spark.createDataFrame([(INSTANT, 1711846800)], "ts timestamp, epoch long")
        row = df.select(
            instant_date("ts").alias("d"),
            time_of_day("ts").alias("t"),
            epoch_seconds_to_date("epoch").alias("e"),
            epoch_seconds_to_date("epoch", "America/Sao_Paulo").alias("local"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (row["d"], row["t"]) == (dt.date(2024, 3, 31), "01:00:30")
    assert (row["e"], row["local"]) == (dt.date(2024, 3, 31), dt.date(2024, 3, 30))


def test_exact_rounding(spark):
    df = spark.createDataFrame([(1.00,), (1.01,), (None,)], "p double")
    assert df.agg(rounded_mean("p").alias("m")).first()["m"] == 1.01  # 1.005 rounds up
    pct = spark.createDataFrame([(13.2, 18.0), (2.0, 0.0), (None, 1.0)], "p double, m double")
    got = [r[0] for r in pct.select(percent_deviation("p", "m")).collect()]
    assert got == [-26.67, None, None]


def test_instants_without_a_zone_are_utc(spark):
    texts = ["2024-03-28T20:07:00", "2024-03-28T20:07:00.000Z", "2024-03-28 22:07:00+02:00", "2024-03-28", "N/A", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_timestamp(parse_instant("t"))).collect()
    assert [r[0] for r in rows] == [1711656420] * 3 + [1711584000, None, None]
