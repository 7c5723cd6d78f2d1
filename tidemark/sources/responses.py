"""Quote API responses: accept or reject, then parse into typed quote rows.

A stored response is ``response_id, symbol, requested_at, status, body``.
The body is JSON text ``{"results": [quote, ...]}`` of which only the first
quote counts. It is parsed once, with a declared nested schema, by
``from_json``; fields that do not fit their type become NULL without
failing the response, and bar dates may be numbers or numeric text.

A response is accepted when its status is 200, its body is JSON, ``results``
has a first element and that element has a symbol. Otherwise it is rejected
with the first reason that applies: ``status``, ``malformed``, ``no_result``
or ``no_symbol``. Rejects are set aside; they never fail a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import epoch_seconds_to_date, instant_date, parse_instant

_CORRUPT = "_corrupt_record"

# The declared schema of one response body (only the fields that are used).
# A bar's date is read as text so that both 1711544400 and "1711544400" parse.
BAR_FIELDS = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
QUOTE_FIELDS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("shortName", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("regularMarketPrice", T.DoubleType()),
        T.StructField("fiftyTwoWeekRange", T.StringType()),
        T.StructField("regularMarketTime", T.StringType()),
        T.StructField("historicalDataPrice", T.ArrayType(BAR_FIELDS)),
    ]
)
BODY_SCHEMA = T.StructType(
    [
        T.StructField("results", T.ArrayType(QUOTE_FIELDS)),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

PARSED_COLUMNS = ["response_id", "symbol", "name", "currency", "price", "range_52w", "quoted_at", "bars"]
REJECT_COLUMNS = ["response_id", "symbol", "requested_at", "status", "reason"]


def _epoch(text: Column) -> Column:
    """Epoch seconds from JSON number text or numeric string."""
    return F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint"))


def _bars(arr: Column) -> Column:
    return F.transform(
        arr,
        lambda b: F.struct(
            _epoch(b["date"]).alias("date"),
            b["open"].alias("open"),
            b["high"].alias("high"),
            b["low"].alias("low"),
            b["close"].alias("close"),
            b["volume"].alias("volume"),
        ),
    )


def classify(responses: DataFrame) -> DataFrame:
    """All response columns plus ``reason`` (NULL when accepted) and ``quote``,
    the parsed first result. The body is parsed once per response."""
    parsed = F.from_json(
        "body",
        BODY_SCHEMA,
        {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": _CORRUPT,
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    # Generating the parsed body (one row per response) keeps later filters
    # on it above the parse, so the optimizer cannot copy the parse into
    # each condition that reads it: every body is parsed exactly once.
    df = responses.select("*", F.explode(F.array(parsed)).alias("__j"))
    j = F.col("__j")
    results = j["results"]
    # The body may fail the declared schema in part (a field of the wrong
    # type) or in whole. Only then is it re-checked for being JSON at all.
    suspicious = j.isNull() | j[_CORRUPT].isNotNull()
    # A JSON parser stops after the closing brace. In an array, text that follows it is an
    # error or a second element.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    not_json = ~F.coalesce(alone, F.lit(False)) | (suspicious & F.try_parse_json("body").isNull())
    first = F.get(results, 0)
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(not_json, F.lit("malformed"))
        .when(results.isNull() | (F.size(results) < 1), F.lit("no_result"))
        .when(first.isNull() | first["symbol"].isNull(), F.lit("no_symbol"))
    )
    return df.select(*responses.columns, reason.alias("reason"), first.alias("quote"))


def accepted_quotes(classified: DataFrame) -> DataFrame:
    """Typed quote rows of the accepted responses, keeping the request columns
    (``requested_at`` orders later merges) and the nested bars."""
    q = F.col("quote")
    return classified.filter(F.col("reason").isNull()).select(
        "response_id",
        F.col("requested_at"),
        q["symbol"].alias("symbol"),
        q["shortName"].alias("name"),
        q["currency"].alias("currency"),
        q["regularMarketPrice"].alias("price"),
        q["fiftyTwoWeekRange"].alias("range_52w"),
        parse_instant(q["regularMarketTime"]).alias("quoted_at"),
        _bars(q["historicalDataPrice"]).alias("bars"),
    )


def rejects(classified: DataFrame) -> DataFrame:
    """The rejected responses with the first reason each fails, one row per
    response_id (stored retries are identical copies)."""
    return classified.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).distinct()


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id: stored retries are identical copies, so a
    hash-aggregated ``distinct`` (combined map-side) removes them."""
    return responses.distinct()


def parse_quote_payloads(responses: DataFrame) -> DataFrame:
    """One typed quote row, nested bars included, per accepted response_id."""
    return accepted_quotes(classify(distinct_responses(responses))).select(*PARSED_COLUMNS)


def quarantine(responses: DataFrame) -> DataFrame:
    """One row per rejected response_id with its first failing reason."""
    return rejects(classify(distinct_responses(responses)))


def flatten_bars(quotes: DataFrame, tz: str = "UTC") -> DataFrame:
    """One dated row per bar of each parsed quote, carrying the quote symbol.

    ``pos`` is the bar's place in the response. The date is the calendar
    date of the bar's epoch seconds in ``tz``; bars without a date are dropped.
    A NULL or empty bar array gives no rows.
    """
    exploded = quotes.select(
        "response_id", "requested_at", "symbol", F.posexplode("bars").alias("pos", "bar")
    )
    b = F.col("bar")
    return exploded.filter(b["date"].isNotNull()).select(
        "response_id",
        "requested_at",
        "pos",
        "symbol",
        epoch_seconds_to_date(b["date"], tz).alias("date"),
        b["open"].alias("open"),
        b["high"].alias("high"),
        b["low"].alias("low"),
        b["close"].alias("close"),
        b["volume"].alias("volume"),
    )


# -- raw response files -------------------------------------------------------

RESPONSE_RECORD = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)


def read_response_files(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Read JSON-lines response records from a folder with a declared schema.

    Returns ``(responses, unreadable)``: the records that parse, and the raw
    lines that are not valid JSON records (set aside as rejects).
    """
    raw = (
        spark.read.schema(RESPONSE_RECORD)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .json(path)
    )
    bad = F.col(_CORRUPT).isNotNull() | F.col("response_id").isNull()
    good = raw.filter(~bad).drop(_CORRUPT)
    unreadable = raw.filter(bad).select(F.col(_CORRUPT).alias("line"))
    return good, unreadable


def rejects_by_day(responses: DataFrame) -> DataFrame:
    """Rejected responses per UTC request date and reason, to watch the
    health of the quote API over time."""
    bad = quarantine(responses)
    return (
        bad.groupBy(instant_date("requested_at").alias("day"), "reason")
        .agg(F.count(F.lit(1)).alias("responses"))
        .orderBy("day", "reason")
    )
