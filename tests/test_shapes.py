"""Changes of the API answers' shape. All bodies are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from tidemark.sources.shapes import monthly_shapes, shape_changes


def responses(spark, *answers):
    rows = [
        (i, "A", dt.datetime(2024, month, 15, tzinfo=dt.timezone.utc), 200, json.dumps({"results": [{"symbol": "A", **fields}, {"other": 1}]}))
        for i, (month, fields) in enumerate(answers)
    ]
    rows += rows[:1]  # stored twice
    rows.append((99, "A", dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc), 500, None))
    return spark.createDataFrame(rows, "response_id long, symbol string, requested_at timestamp, status int, body string")


def test_fields_appear_vanish_and_change_type(spark):
    df = responses(
        spark,
        (1, {"price": 1.5, "Price": True, "historicalDataPrice": [{"close": 1}, {"close": None}, {"close": 2}]}),
        (1, {"price": 2, "historicalDataPrice": []}),
        (3, {"price": "2", "nested": {"a": 1}, "historicalDataPrice": None}),  # February has no accepted response
        (4, {"price": "2", "nested": {}, "Price": False}),
    )
    got = {(r["month"].month, r["field"], r["type"]): (r["responses"], r["change"]) for r in shape_changes(monthly_shapes(df)).collect()}
    bars = "historicalDataPrice"
    assert got == {
        (1, "symbol", "string"): (2, None), (3, "symbol", "string"): (1, None), (4, "symbol", "string"): (1, None),
        (1, "price", "number"): (2, None), (3, "price", "number"): (0, "vanished"),
        (3, "price", "string"): (1, "appeared"), (4, "price", "string"): (1, None),
        (1, "Price", "boolean"): (1, None), (3, "Price", "boolean"): (0, "vanished"), (4, "Price", "boolean"): (1, "appeared"),
        (3, "nested", "object"): (1, "appeared"), (4, "nested", "object"): (1, None),
        (1, bars, "array"): (2, None), (3, bars, "array"): (0, "vanished"),
        (3, bars, "null"): (1, "appeared"), (4, bars, "null"): (0, "vanished"),
        (1, f"{bars}.close", "number"): (1, None), (3, f"{bars}.close", "number"): (0, "vanished"),
        (1, f"{bars}.close", "null"): (1, None), (3, f"{bars}.close", "null"): (0, "vanished"),
    }


def test_no_responses_have_no_shape(spark):
    assert shape_changes(monthly_shapes(responses(spark, (1, {})).limit(0))).count() == 0
