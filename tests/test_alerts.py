"""Price alerts from streamed responses, whatever the batches and stops.

All responses are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tidemark.plans.lakehouse import Lakehouse
from tidemark.streaming import alerts

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
PRICES = [("A", 10.0), ("B", 5), ("A", 10.49), ("A", 9.9655), ("B", None), ("B", 0), ("B", 5.25), ("A", -1), ("A", 9.9655), ("B", 4.9875), ("C", 1)]


def response(i, symbol, price):
    body = json.dumps({"results": [{"symbol": symbol, "regularMarketPrice": price}]})
    return i, symbol, START + dt.timedelta(minutes=i // 2), 200, body


def arrive(spark, folder, responses):
    rows = spark.createDataFrame(responses, "response_id long, symbol string, requested_at timestamp, status int, body string")
    rows.coalesce(1).write.mode("append").parquet(folder)


def found(df):
    return sorted((r["response_id"], r["symbol"], r["price"], r["previous_price"], r["pct"]) for r in df.collect())


@pytest.mark.parametrize("cuts", [[11], [3, 6, 11], [1, 2, 5, 7, 9, 10, 11]])
def test_alerts_do_not_depend_on_batches(spark, cuts):
    lh, stored = Lakehouse.open(spark), [response(i, *p) for i, p in enumerate(PRICES)]
    start = 0
    for end in cuts:  # each part begins with a copy of the response before it
        arrive(spark, f"{lh.root}/in", stored[max(start - 1, 0) : end])
        got = alerts.watch_prices(lh, f"{lh.root}/in", f"{lh.root}/position")
        start = end
    # A fell by 5.0000 % and a little less than 5.005; B rose by exactly 5 % and fell by exactly 5 %.
    assert found(got) == [(3, "A", 9.9655, 10.49, -5.0), (6, "B", 5.25, 5.0, 5.0), (9, "B", 4.9875, 5.25, -5.0)]


def test_a_batch_stopped_after_its_alerts_gives_none_twice(spark, monkeypatch):
    lh = Lakehouse.open(spark)
    folder, position = f"{lh.root}/in", f"{lh.root}/position"
    arrive(spark, folder, [response(0, "A", 10)])
    alerts.watch_prices(lh, folder, position)
    arrive(spark, folder, [response(1, "A", 20), response(2, "A", 5)])
    replace = lh.gold.replace

    def stop(table, *args, **kwargs):
        if table == alerts.LAST_PRICES:
            raise RuntimeError("stopped")
        return replace(table, *args, **kwargs)

    monkeypatch.setattr(lh.gold, "replace", stop)
    with pytest.raises(Exception, match="stopped"):
        alerts.watch_prices(lh, folder, position)
    monkeypatch.undo()
    assert lh.gold.read(alerts.ALERTS).count() == 2
    assert found(alerts.watch_prices(lh, folder, position)) == [(1, "A", 20.0, 10.0, 100.0), (2, "A", 5.0, 20.0, -75.0)]
