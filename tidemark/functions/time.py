"""Time expressions that never depend on the session time zone.

Spark renders ``TIMESTAMP`` values in the session time zone, so ``to_date``
or ``date_format`` on an instant can change with a configuration setting.
These helpers first turn an instant into the wall-clock time of an explicit
zone (a ``TIMESTAMP_NTZ``), where dates and clock times are fixed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.columns import ColumnOrName, to_col

UTC = "UTC"


def wall_clock(ts: ColumnOrName, tz: str = UTC) -> Column:
    """Wall-clock time of the instant ``ts`` in zone ``tz``, as TIMESTAMP_NTZ."""
    return F.convert_timezone(None, F.lit(tz), to_col(ts))


def instant_date(ts: ColumnOrName, tz: str = UTC) -> Column:
    """Calendar date of the instant ``ts`` in zone ``tz``."""
    return F.to_date(wall_clock(ts, tz))


def time_of_day(ts: ColumnOrName, tz: str = UTC) -> Column:
    """Zero-padded 24-hour ``HH:mm:ss`` text of ``ts`` in ``tz``; fractions are dropped."""
    return F.date_format(wall_clock(ts, tz), "HH:mm:ss")


def epoch_seconds_to_date(seconds: ColumnOrName, tz: str = UTC) -> Column:
    """Calendar date in ``tz`` of an epoch-seconds value (bigint)."""
    return instant_date(F.timestamp_seconds(to_col(seconds)), tz)


def parse_instant(text: ColumnOrName) -> Column:
    """ISO-8601 text to an instant; NULL for text that is not a valid instant.

    Text that names no zone is UTC, whatever the session's zone.
    """
    text = F.trim(to_col(text))
    zoneless = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(text, F.lit("T00:00:00Z"))).when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$"), F.concat(text, F.lit("Z"))
    )
    return F.try_to_timestamp(F.coalesce(zoneless, text))


def on_or_after_days_before(d: ColumnOrName, as_of: Column, days: int) -> Column:
    """True when date ``d`` is at most ``days`` calendar days before ``as_of`` (inclusive)."""
    return to_col(d) >= F.date_sub(as_of, days)
