"""How the shape of the quote API's answers changes from month to month.

The parser declares the fields it needs and passes over all others, so a field that is
renamed, dropped or sent as another type turns into NULLs without an error. Comparing the
fields found in each month shows such a change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import instant_date
from tidemark.sources.responses import classify

FIELDS = "map<string,variant>"
BARS = "historicalDataPrice"


def json_type(value: Column) -> Column:
    """``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    name = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (name == "VOID"), "null")
        .when(name == "BOOLEAN", "boolean")
        .when(name == "STRING", "string")
        .when(name.startswith("ARRAY"), "array")
        .when(name.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def _typed_fields(fields: Column, prefix: str = "") -> Column:
    return F.transform(
        F.map_entries(fields),
        lambda e: F.struct(F.concat(F.lit(prefix), e["key"]).alias("field"), json_type(e["value"]).alias("type")),
    )


def monthly_shapes(responses: DataFrame) -> DataFrame:
    """In how many accepted responses of each month (UTC) a field of the first result had which type.

    Fields of the daily bars are named ``historicalDataPrice.close`` and so on; however many
    bars have one, its response counts once. Stored copies of a response count once. Each
    response is reduced to its set of fields where it lies, and only these sets are shuffled.
    A body that repeats a name within one object has no clear fields and is passed over.
    """
    accepted = classify(responses).where("reason IS NULL")
    quote = F.try_variant_get(F.try_parse_json("body"), "$.results[0]", FIELDS)
    # One row per response: the fields are taken from the body once, not in every expression below.
    quotes = accepted.select("response_id", F.trunc(instant_date("requested_at"), "month").alias("month"), F.explode(F.array(quote)).alias("quote"))
    bars = F.try_variant_get(F.col("quote")[BARS], "$", "array<variant>")
    of_bars = F.flatten(F.transform(bars, lambda bar: F.coalesce(_typed_fields(F.try_variant_get(bar, "$", FIELDS), f"{BARS}."), F.array())))
    found = F.array_distinct(F.concat(_typed_fields(F.col("quote")), F.coalesce(of_bars, F.array())))
    shapes = quotes.select("response_id", "month", F.array_sort(found).alias("found")).distinct()
    return shapes.select("month", F.inline("found")).groupBy("month", "field", "type").agg(F.count("*").alias("responses"))


def shape_changes(shapes: DataFrame) -> DataFrame:
    """Add ``change`` to the monthly shapes: ``appeared`` where the month before lacks the field in this type.

    One that the month before had and this month lacks gives a row of its own, ``vanished``, with 0
    responses. Months without accepted responses are passed over; the first month has no changes.
    """
    months = shapes.agg(F.array_sort(F.collect_set("month")).alias("months"))  # one row, a date for each month
    numbered = months.select(F.posexplode("months").alias("n", "month"), "months")
    each = Window.partitionBy("field", "type").orderBy("n")
    dated = shapes.join(F.broadcast(numbered), "month").select(
        "*", F.lag("n").over(each).alias("before"), F.lead("n").over(each).alias("after")
    )
    new = (F.col("n") > 0) & (F.coalesce("before", F.lit(-1)) != F.col("n") - 1)
    following = F.get("months", F.col("n") + 1)
    gone = following.isNotNull() & (F.coalesce("after", F.lit(-1)) != F.col("n") + 1)
    present = F.struct("month", "responses", F.when(new, "appeared").alias("change"))
    absent = F.struct(following.alias("month"), F.lit(0).cast("long").alias("responses"), F.lit("vanished").alias("change"))
    rows = dated.select("field", "type", F.inline(F.when(gone, F.array(present, absent)).otherwise(F.array(present))))
    return rows.select("month", "field", "type", "responses", "change")
