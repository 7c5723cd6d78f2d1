"""Parsing and quarantining quote API responses.

All bodies below are made up for the test; they imitate the API's shape.
"""

from __future__ import annotations

import datetime as dt

from tidemark.sources.responses import accepted_quotes, classify, distinct_responses, flatten_bars, parse_quote_payloads, quarantine

GOOD = (
    '{"results": [{"symbol": "A", "shortName": "Alpha", "currency": "BRL", "regularMarketPrice": 13.2,'
    ' "fiftyTwoWeekRange": "9.00 - 15.00", "regularMarketTime": "2024-03-28T20:07:00.000Z",'
    ' "historicalDataPrice": ['
    '{"date": 1711544400, "open": 12.0, "high": 13.0, "low": 11.5, "close": 12.5, "volume": 1000},'
    '{"date": "1711630800", "open": 12.5, "high": 13.5, "low": 12.0, "close": 13, "volume": 2000},'
    '{"date": 1711846800, "open": 1, "high": 1, "low": 1, "close": null, "volume": 1}]}],'
    ' "extra": {"unknown": true}}'
)
T = dt.datetime(2024, 3, 28, 21, 0, tzinfo=dt.timezone.utc)


def responses(spark):
    rows = [
        (1, "A", T, 200, GOOD),
        (1, "A", T, 200, GOOD),  # a stored retry: identical copy
        (2, "B", T, 404, '{"error": true}'),
        (3, "C", T, 200, '{"results": [{"symbol": "C", "regular'),  # truncated
        (4, "D", T, 200, '{"results": []}'),
        (5, "E", T, 200, '{"results": [{"shortName": "no symbol"}]}'),
        (6, "F", T, 200, '{"results": [{"symbol": "F", "regularMarketPrice": 7, "regularMarketTime": "N/A",'
                         ' "historicalDataPrice": []}, {"symbol": "ZZZ"}]}'),
        (7, "G", T, 500, None),
        (8, "H", T, 200, None),
        (9, "I", T, 200, '{"results": {"symbol": "I"}}'),
        (10, "J", T, 200, '{"results": [{"symbol": "J", "historicalDataPrice": null}]}'),
    ]
    return spark.createDataFrame(rows, "response_id long, symbol string, requested_at timestamp, status int, body string")


def test_parse_accepts_and_types_fields(spark):
    got = {r["response_id"]: r for r in parse_quote_payloads(responses(spark)).collect()}
    assert sorted(got) == [1, 6, 10]
    a = got[1]
    assert (a["symbol"], a["name"], a["currency"], a["price"], a["range_52w"]) == ("A", "Alpha", "BRL", 13.2, "9.00 - 15.00")
    assert a["quoted_at"].astimezone(dt.timezone.utc) == dt.datetime(2024, 3, 28, 20, 7, tzinfo=dt.timezone.utc)
    assert [b["date"] for b in a["bars"]] == [1711544400, 1711630800, 1711846800]
    assert a["bars"][1]["close"] == 13.0 and a["bars"][2]["close"] is None
    assert got[6]["price"] == 7.0 and got[6]["quoted_at"] is None and got[6]["bars"] == []
    assert got[10]["bars"] is None


def test_quarantine_reasons(spark):
    got = {r["response_id"]: r["reason"] for r in quarantine(responses(spark)).collect()}
    assert got == {2: "status", 3: "malformed", 4: "no_result", 5: "no_symbol", 7: "status", 8: "malformed", 9: "no_result"}


def test_every_response_is_accepted_or_rejected_once(spark):
    df = responses(spark)
    accepted = {r[0] for r in parse_quote_payloads(df).select("response_id").collect()}
    rejected = [r[0] for r in quarantine(df).select("response_id").collect()]
    assert len(rejected) == len(set(rejected)) and not accepted & set(rejected)
    assert accepted | set(rejected) == {r[0] for r in df.select("response_id").distinct().collect()}


def test_bar_dates_in_utc_and_exchange_zone(spark):
    parsed = accepted_quotes(classify(distinct_responses(responses(spark)))).filter("response_id = 1")
    utc = [r["date"] for r in flatten_bars(parsed).orderBy("pos").collect()]
    local = [r["date"] for r in flatten_bars(parsed, "America/Sao_Paulo").orderBy("pos").collect()]
    assert utc == [dt.date(2024, 3, 27), dt.date(2024, 3, 28), dt.date(2024, 3, 31)]
    assert local[2] == dt.date(2024, 3, 30)


def test_only_strict_json_is_accepted(spark):
    good = '{"results": [{"symbol": "A", "regularMarketPrice": 1.5}]}'
    bad = [good + " tail", good + "}", good + ' {"a": 1}', good + "," + good, good.replace('"', "'"), good.replace("1.5", "NaN"), good[:-3], None]
    rows = spark.createDataFrame([(200, body) for body in [good, good + " \n", *bad]], "status int, body string")
    assert [r.reason for r in classify(rows).collect()] == [None, None] + ["malformed"] * len(bad)
