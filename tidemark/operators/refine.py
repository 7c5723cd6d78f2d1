"""Silver layer: row-wise models, cleaning with reasons, and enrichment.

A row-wise model is the select list of a SQL query (``models/*.sql``). It
runs over a whole table for a full build, and over a change batch with the
change metadata carried alongside, so one model serves both the full and
the incremental load. Only key-preserving, row-wise expressions qualify:
anything that joins or aggregates must be rebuilt in full instead.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import trim_space
from tidemark.schemas import CHANGE_METADATA, CHANGE_TYPE, PREIMAGE


def load_model(name: str) -> str:
    """The select list of a packaged model, such as ``"prices"`` or ``"closes"``."""
    return resources.files("tidemark.models").joinpath(f"{name}.sql").read_text()


def run_model(df: DataFrame, select_list: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``SELECT <select_list> [, keep...] FROM df`` in the session of ``df``."""
    extra = "".join(f"\n, `{c}`" for c in keep)
    return df.sparkSession.sql(f"SELECT\n{select_list}\n{extra}\nFROM {{source}}", source=df)


def prices(quotes: DataFrame) -> DataFrame:
    """Standardized prices: symbol, price, UTC date and 'HH:mm:ss' time of quoted_at."""
    return run_model(quotes, load_model("prices"))


def closes(bars: DataFrame) -> DataFrame:
    """Standardized closes: symbol, date and close as price."""
    return run_model(bars, load_model("closes"))


def transform_changes(changes: DataFrame, select_list: str) -> DataFrame:
    """Run a row-wise model over a change batch, keeping the change metadata.

    Update preimages are dropped: they never decide a merge.
    """
    effective = changes.filter(F.col(CHANGE_TYPE) != PREIMAGE)
    return run_model(effective, select_list, keep=tuple(CHANGE_METADATA))


def first_failing(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition is true, else NULL.

    A condition that evaluates to NULL does not fail its rule.
    """
    out = F.lit(None).cast("string")
    for name, failed in reversed(rules):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def clean_bars(bars: DataFrame) -> DataFrame:
    """Trim and upper-case symbols, drop identical rows, and flag failing rows.

    ``reason`` is the first failing rule, NULL when all pass: ``no_close``,
    ``bad_close`` (zero or negative), ``bad_range`` (with open, high and low
    present: low above the smaller of open and close, or high below the
    larger) and ``bad_volume`` (negative).
    """
    cols = bars.columns
    cleaned = bars.select(*[F.upper(trim_space("symbol")).alias("symbol") if c == "symbol" else F.col(c) for c in cols])
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    ohl = o.isNotNull() & h.isNotNull() & lo.isNotNull()
    rules = [
        ("no_close", c.isNull()),
        ("bad_close", c <= 0),
        ("bad_range", ohl & ((lo > F.least(o, c)) | (h < F.greatest(o, c)))),
        ("bad_volume", v < 0),
    ]
    return cleaned.distinct().withColumn("reason", first_failing(rules))


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Trim and upper-case symbol and currency, trim name (case and accents
    kept), drop identical rows, and flag failing rows with ``reason``:
    ``no_price``, ``bad_price`` (zero or negative), ``no_time``."""
    std = {
        "symbol": F.upper(trim_space("symbol")),
        "currency": F.upper(trim_space("currency")),
        "name": trim_space("name"),
    }
    cleaned = quotes.select(*[std[c].alias(c) if c in std else F.col(c) for c in quotes.columns])
    p, t = F.col("price"), F.col("quoted_at")
    rules = [("no_price", p.isNull()), ("bad_price", p <= 0), ("no_time", t.isNull())]
    return cleaned.distinct().withColumn("reason", first_failing(rules))


def enrich(df: DataFrame, lookup: DataFrame, keys: list[str], columns: list[Column | str]) -> DataFrame:
    """Left join ``df`` to a lookup holding one row per key and add ``columns``
    of it; rows without a match get NULLs.

    The lookup side is small (one row per listed symbol); the planner
    broadcasts it when its measured size is under the broadcast threshold and
    otherwise shuffles both sides, with skewed partitions of ``df`` split.
    """
    added = [F.col(c) if isinstance(c, str) else c for c in columns]
    right = lookup.select(*keys, *added)
    return df.join(right, keys, "left")
