"""Watch quote API responses as they arrive and report large moves of a symbol's price.

Responses must arrive in request order, ``(requested_at, response_id)``. The last price of each
symbol is kept in a table between batches, so a price is compared with the one before it
however long ago that was, and the sizes of the batches do not matter.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import exact_price, percent_change
from tidemark.operators.keyed import insert_missing, latest
from tidemark.operators.landing import request_order_desc
from tidemark.plans.lakehouse import APPLIED_BATCH, Lakehouse
from tidemark.sources.responses import accepted_quotes, classify
from tidemark.streaming.drain import drain, read_parquet_stream

ALERTS = "price_alerts"
LAST_PRICES = "last_prices"


def price_moves(prices: DataFrame, limit: float) -> DataFrame:
    """Prices that differ from the symbol's previous one by at least ``limit`` percent of it.

    ``prices`` hold ``response_id``, ``symbol``, ``requested_at`` and an exact, positive ``price``.
    The limit is tested before ``pct`` is rounded. A symbol's first price is no move.
    """
    before = F.lag("price").over(Window.partitionBy("symbol").orderBy("requested_at", "response_id"))
    compared = prices.withColumn("previous_price", before)
    moved = F.abs(F.col("price") - F.col("previous_price")) * 100 >= F.col("previous_price") * F.lit(Decimal(str(limit)))
    return compared.where(moved).select(
        "response_id",
        "symbol",
        "requested_at",
        F.col("price").cast("double").alias("price"),
        F.col("previous_price").cast("double").alias("previous_price"),
        percent_change("price", "previous_price").alias("pct"),
    )


def watch_prices(
    lh: Lakehouse, responses_path: str, checkpoint: str, *, limit: float = 5, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the response files under ``responses_path``; returns all alerts so far.

    Alerts are added before the last prices move on. A batch that runs again after a stop
    thus finds the same moves, and adds those whose ``response_id`` has no alert yet. Responses
    without a positive price are passed over, and stored copies count once.
    """
    store = lh.gold

    def compare(batch: DataFrame, batch_id: int) -> None:
        known = store.exists(LAST_PRICES)
        if known and batch_id <= int(store.properties(LAST_PRICES).get(APPLIED_BATCH, "-1")):
            return
        quotes = accepted_quotes(classify(batch)).withColumn("price", exact_price("price")).where("price > 0")
        prices = quotes.select("response_id", "symbol", "requested_at", "price").distinct()
        if known:  # a copy of the last response of the batch before is that response
            prices = prices.unionByName(store.read(LAST_PRICES)).distinct()
        prices = prices.checkpoint()
        alerts = price_moves(prices, limit)
        if store.exists(ALERTS):
            store.append(ALERTS, insert_missing(store.read(ALERTS), alerts, ["response_id"]))
        else:
            store.replace(ALERTS, alerts)
        store.replace(LAST_PRICES, latest(prices, "symbol", request_order_desc()), props={APPLIED_BATCH: str(batch_id)})

    stream = read_parquet_stream(lh.spark, responses_path, max_files_per_trigger=max_files_per_trigger)
    drain(stream, compare, checkpoint)
    lh.spark.catalog.refreshTable(store.ident(ALERTS))
    return store.read(ALERTS)
