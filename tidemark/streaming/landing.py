"""Land quote API responses continuously from a folder of response files.

Each micro-batch is landed like a batch run: rejects to quarantine, the
last quote per symbol upserted, unseen ``(symbol, date)`` bars inserted.
Because "first bar wins" and "last quote wins" only hold across batches
when older requests come first, the folder should receive files in request
order; the file source takes the oldest files first, and
``max_files_per_trigger`` bounds each batch.

A batch id already recorded on the bar table is skipped, so a retried
batch after a failure between the write and the checkpoint commit lands
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.plans import landing
from tidemark.plans.lakehouse import APPLIED_BATCH, Lakehouse
from tidemark.sources.responses import accepted_quotes
from tidemark.streaming.drain import drain, read_parquet_stream


def land_stream(
    lh: Lakehouse,
    responses_path: str,
    checkpoint: str,
    *,
    tz: str = "UTC",
    quotes: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drain all response files under ``responses_path`` into the landing
    tables; returns the landed bar table."""
    store = lh.landing

    def applied() -> int:
        if not store.exists(landing.BARS):
            return -1
        return int(store.properties(landing.BARS).get(APPLIED_BATCH, "-1"))

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= applied():
            return
        parsed_all = landing.parse_batch(batch)
        landing.quarantine(lh, parsed_all)
        parsed = accepted_quotes(parsed_all)
        if quotes:
            landing.land_quotes(lh, parsed)
        landing.land_bars(lh, parsed, tz=tz)
        store.set_properties(landing.BARS, {APPLIED_BATCH: str(batch_id)})

    stream = read_parquet_stream(lh.spark, responses_path, max_files_per_trigger=max_files_per_trigger)
    drain(stream, land_batch, checkpoint)
    lh.spark.catalog.refreshTable(store.ident(landing.BARS))
    return store.read(landing.BARS)
