"""Partitioning of a table by a calendar unit of one of its date columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The partition of rows without a date, so that it can be swapped and pruned like any other.
UNDATED = "1900-01-01"


@dataclass(frozen=True)
class Partitioning:
    """Partition a table by ``trunc(source, unit)`` in a hidden column.

    Monthly partitions of a daily table keep the partition count small
    (twelve a year, each with files sized by the writer) while a merge still
    rewrites only the months its changes touch. The partition column is
    written and used for pruning, and left out when the table is read.
    """

    source: str
    unit: str = "month"

    @property
    def column(self) -> str:
        return f"_{self.unit}"

    def value(self, source: Column | None = None) -> Column:
        """The partition value (a date) of a row, or of the given date column."""
        unit = F.trunc(source if source is not None else F.col(self.source), self.unit)
        return F.coalesce(unit, F.lit(UNDATED).cast("date"))

    def encode(self) -> str:
        return f"{self.source}:{self.unit}"

    @staticmethod
    def decode(text: str | None) -> Partitioning | None:
        if not text:
            return None
        source, unit = text.split(":", 1)
        return Partitioning(source, unit)
