"""Keyed reductions and merges expressed as joins and windowed top-1.

Every operator here is a DataFrame-to-DataFrame function with the key
columns as an argument. None collects data or loops over keys.

Top-1 per key is ``row_number() == 1`` over a window partitioned by the
keys. Spark plans it with a partial ``WindowGroupLimit`` before the shuffle
and a final one after it, so each map task forwards at most one row per key:
a hot key with a large share of the rows does not land in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import as_list

_RN = "__rn"


def latest(df: DataFrame, keys: str | Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per distinct key: the first row under ``order_by``.

    ``order_by`` lists sort expressions (for example ``F.desc_nulls_last("ts")``);
    rows tied on all of them are interchangeable and any one is kept.
    Rows whose key is NULL form their own group, as in ``GROUP BY``.
    """
    w = Window.partitionBy(*as_list(keys)).orderBy(*order_by)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def newest_first(*columns: str) -> list[Column]:
    """Sort expressions: greatest first, NULL below every value, per column."""
    return [F.desc_nulls_last(c) for c in columns]


def oldest_first(*columns: str) -> list[Column]:
    """Sort expressions: smallest first, NULL after every value, per column."""
    return [F.asc_nulls_last(c) for c in columns]


def never_broadcast(side: DataFrame) -> DataFrame:
    """One side of a join whose two sides grow together: both are shuffled by the keys.

    Spark judges a stored table by its compressed files. Left to itself, it broadcasts
    tables that take ten times as much memory or more, through the driver.
    """
    return side.hint("merge")


def upsert(target: DataFrame, source: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Overwrite target rows whose key is in ``source`` and insert the rest.

    Keys match with ``=``: NULL keys never match. Every target row whose key
    no source row has is kept as it is, duplicates included; every source
    row is added. ``source`` should hold one row per key.
    """
    k = as_list(keys)
    kept = target.join(never_broadcast(source.select(*k)), k, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def insert_missing(target: DataFrame, source: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose key the target lacks (the rows an insert-only
    merge appends). The target itself is never changed."""
    k = as_list(keys)
    return source.join(never_broadcast(target.select(*k)), k, "left_anti").select(*target.columns)


def update_where(df: DataFrame, condition: Column, values: dict[str, Column]) -> DataFrame:
    """``UPDATE ... SET col = value WHERE condition`` as one projection."""
    return df.select(
        *[
            (F.when(condition, values[c]).otherwise(F.col(c)) if c in values else F.col(c)).alias(c)
            for c in df.columns
        ]
    )
