"""Shards of near equal size that keep equal texts together, by best-fit decreasing.

Groups are taken by falling size; each enters the shard in which the least room
is left that still takes it. A balanced tree holds the shards by the room they have.

However large the corpus, the packing sees a bounded number of groups: those that
weigh much on their own, and parcels of the many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored, text_of

#: Parcels for each shard. More of them make shards more equal, and the packing longer.
PARCELS = 128


class RoomTree:
    """(room, shard) pairs in an AVL tree: find the tightest that fits, in logarithmic time."""

    def __init__(self) -> None:
        self._root = None

    # A node is (pair, left, right, height). Nodes are never changed, only replaced.
    @staticmethod
    def _node(pair, left, right):
        def height(n):
            return n[3] if n else 0

        def join(pair, left, right):
            return pair, left, right, 1 + max(height(left), height(right))

        if height(left) > height(right) + 1:
            inner = left[2]
            if height(left[1]) >= height(inner):
                return join(left[0], left[1], join(pair, inner, right))
            return join(inner[0], join(left[0], left[1], inner[1]), join(pair, inner[2], right))
        if height(right) > height(left) + 1:
            inner = right[1]
            if height(right[2]) >= height(inner):
                return join(right[0], join(pair, left, inner), right[2])
            return join(inner[0], join(pair, left, inner[1]), join(right[0], inner[2], right[2]))
        return join(pair, left, right)

    def add(self, pair: tuple[int, int]) -> None:
        def put(n):
            if not n:
                return self._node(pair, None, None)
            return self._node(n[0], put(n[1]), n[2]) if pair < n[0] else self._node(n[0], n[1], put(n[2]))

        self._root = put(self._root)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the pair with the least room of at least ``size``."""
        n, best = self._root, None
        while n:
            best, n = (n[0], n[1]) if n[0][0] >= size else (best, n[2])

        def without(n, pair):
            if pair < n[0]:
                return self._node(n[0], without(n[1], pair), n[2])
            if pair > n[0]:
                return self._node(n[0], n[1], without(n[2], pair))
            if not n[1] or not n[2]:
                return n[1] or n[2]
            after = n[2]
            while after[1]:
                after = after[1]
            return self._node(after[0], n[1], without(n[2], after[0]))

        if best:
            self._root = without(self._root, best)
        return best


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """The shard of each item, using few shards of ``capacity``. A larger item gets a shard of its own."""
    tree, shard_of, shards = RoomTree(), [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, shard = tree.take_tightest(sizes[item]) or (max(capacity, sizes[item]), shards)
        shards = max(shards, shard + 1)
        shard_of[item] = shard
        tree.add((room - sizes[item], shard))
    return shard_of


def fit_into(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each item, with at most ``shards`` shards of the least capacity that does."""
    low = max([-(-sum(sizes) // shards), *sizes, 1])
    high = 2 * low  # always enough: any two shards are fuller than that together, or would be one
    packed = best_fit_decreasing(sizes, high)
    while high - low > low // 20_000:
        capacity = (low + high) // 2
        tried = best_fit_decreasing(sizes, capacity)
        if max(tried, default=0) < shards:
            high, packed = capacity, tried
        else:
            low = capacity + 1
    return packed


def assign_shards(docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text", overhead: int = 8) -> DataFrame:
    """Put every row into one of ``shards`` shards of near equal size.

    A row's size is its text in UTF-8 bytes (null: none) plus ``overhead``. Rows of
    equal text share a shard, unless together they are larger than one: then they
    are spread. Returns ``id``, ``size``, ``text_crc32``, ``shard`` and ``slot``,
    the row's place in its shard, gapless from 0; one row for each input row.
    """
    body = text_of(text)
    rows = stored(
        docs.select(
            F.col(id).alias("_id"),
            (F.octet_length(body) + F.lit(overhead)).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.xxhash64(body).alias("_group"),
        ),
        "sizes",
    )
    total, parcels = rows.agg(F.sum("size")).first()[0] or 1, PARCELS * shards
    # Groups larger than a parcel is on average. There are at most as many of them as parcels.
    large = rows.groupBy("_group").agg(F.sum("size").alias("_size")).where(F.col("_size") > total / parcels)
    parts = F.when(F.col("_size") > total / shards, F.ceil(F.col("_size") * parcels / total)).otherwise(1)
    large = stored(large.select("_group", parts.alias("_parts")), "large-groups")
    small = F.col("_parts").isNull()
    rows = rows.join(F.broadcast(large), "_group", "left").select(
        "_id",
        "size",
        "text_crc32",
        F.when(small, F.pmod("_group", F.lit(parcels))).otherwise(F.col("_group")).alias("_unit"),
        F.when(small, -1).otherwise(F.pmod(F.xxhash64("_id", "text_crc32"), F.col("_parts"))).alias("_part"),
    )
    units = rows.groupBy("_unit", "_part").agg(F.sum("size").alias("size")).orderBy("_unit", "_part").collect()
    packed = fit_into([u["size"] for u in units], shards)
    plan = docs.sparkSession.createDataFrame(
        [(u["_unit"], u["_part"], shard) for u, shard in zip(units, packed, strict=True)], "_unit long, _part long, shard int"
    )
    return _numbered(rows.join(F.broadcast(plan), ["_unit", "_part"]).select("_id", "size", "text_crc32", "shard")).withColumnRenamed("_id", id)


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each shard.

    Each task sorts its own rows by shard and numbers them. Only the counts of
    tasks and shards are summed up, so no shard has to pass through one task.
    """
    at = F.monotonically_increasing_id()  # the task in the high bits, the row from 0 in the lower 33
    rows = stored(rows.sortWithinPartitions("shard").withColumn("_at", at), "sharded").withColumn("_task", F.shiftright("_at", 33))
    counts = rows.groupBy("shard", "_task").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(offsets, ["shard", "_task"]).withColumn("slot", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")
