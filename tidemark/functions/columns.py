"""Small helpers for building column lists and null-safe comparisons."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def all_of(conditions: Iterable[Column]) -> Column:
    """Logical AND of the conditions; TRUE when there are none."""
    conds = list(conditions)
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def rows_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Null-safe equality of two column tuples (NULL equals NULL)."""
    return all_of(a.eqNullSafe(b) for a, b in zip(left, right, strict=True))


def trim_space(c: ColumnOrName) -> Column:
    """Text without white space (spaces, tabs, line breaks) at either end."""
    return F.regexp_replace(to_col(c), r"^\s+|\s+$", "")
