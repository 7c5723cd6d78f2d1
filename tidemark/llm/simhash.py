"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in few bits.

Fingerprints that close are found by a self-join of the binary trie of all
fingerprints. Pairs of nodes are walked down together; each time their branches
differ, one bit of the error budget is spent, and a pair that overdraws it is
dropped with everything below. The upper trie is walked once, on counts. Each
pair of subtries that survives there is one piece of work for one task.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import ship_package, stored, text_of, unused_name
from tidemark.llm.components import connected_components

BITS = 64
SHINGLE, DISTANCE = 3, 3
SEED = 42
#: Subtries are split until they hold no more fingerprints, and at least so many times:
#: 16 of them make over a hundred pieces of work.
SUBTRIE, LEAST_DEPTH = 1 << 18, 4
#: Node pairs that a task walks at a time.
STEP = 1 << 18
#: Node pairs with no more pairs of fingerprints below are compared bit by bit.
FEW = 32


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of all runs of ``shingle`` words, as an unsigned integer.

    Words are what white space (ASCII) separates, A-Z lower-cased. A text of fewer
    words is one shingle; one without words has fingerprint zero. A bit is set if it
    is in more than half of the shingles' hashes; repeated shingles count each time.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = iter(zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words])
    digest, join = xxhash.xxh64_intdigest, b" ".join
    counts, n = np.zeros(BITS, np.int64), 0
    while hashes := [digest(join(run), SEED) for run in islice(runs, 1 << 16)]:  # long texts in parts
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = SHINGLE, into: str = "fingerprint") -> DataFrame:
    """Add the SimHash of every ``text`` (null: empty) as a long holding its 64 bits."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(into, compute(text_of(text).cast("binary")))


def split_trie(fingerprints: DataFrame, most: int = SUBTRIE) -> list[tuple[int, int]]:
    """Roots of subtries that together hold all fingerprints, as (prefix, depth), in order.

    Only counts reach the driver: of 8 bits more at a time, below nodes that are too full.
    """
    roots, full = [], [(0, 0)]
    for depth in range(0, BITS, 8):
        if not full:
            break
        shift = BITS - depth - 8
        prefixes = fingerprints.select(F.shiftrightunsigned("fingerprint", shift).alias("prefix"))
        if depth:
            parents = fingerprints.sparkSession.createDataFrame([(prefix,) for prefix, _ in full], "parent long")
            prefixes = prefixes.join(F.broadcast(parents), F.shiftrightunsigned("prefix", 8) == F.col("parent"), "left_semi")
        counts = {r["prefix"] % (1 << 64): r["count"] for r in prefixes.groupBy("prefix").count().collect()}
        nodes, full = full, []
        while nodes:
            prefix, at = nodes.pop()
            below = depth + 8 - at
            size = sum(counts.get((prefix << below) + i, 0) for i in range(1 << below))
            if not size:
                continue
            if (size <= most and at >= LEAST_DEPTH) or at == BITS:
                roots.append((prefix, at))
            elif below == 0:
                full.append((prefix, at))
            else:
                nodes += [(2 * prefix, at + 1), (2 * prefix + 1, at + 1)]
    return sorted(roots, key=lambda r: r[0] << (BITS - r[1]))


def near_roots(roots: list[tuple[int, int]], distance: int) -> list[tuple[int, int]]:
    """Pairs of subtries (a <= b) whose prefixes differ in at most ``distance`` of the bits both have."""
    prefixes = np.array([p << (BITS - d) for p, d in roots], np.uint64)
    masks = np.array([((1 << d) - 1) << (BITS - d) for _, d in roots], np.uint64)
    pairs = []
    for a in range(len(roots)):
        differing = np.bitwise_count((prefixes[a:] ^ prefixes[a]) & masks[a:] & masks[a])
        pairs += [(a, a + int(b)) for b in np.flatnonzero(differing <= distance)]
    return pairs


class Groups:
    """Numbers 0 to n-1 in groups; each is labelled with the least of its group."""

    def __init__(self, n: int) -> None:
        self.label = np.arange(n)

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.label[a], self.label[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while (self.label != (up := self.label[self.label])).any():
                self.label = up

    def one_group(self) -> tuple[np.ndarray, np.ndarray]:
        """For ranges of numbers: in [lo, hi) all are in one group if ``changes[hi - 1] == changes[lo]``."""
        return self.label, np.concatenate([[0], np.cumsum(self.label[1:] != self.label[:-1])])


def join_subtries(prints: np.ndarray, cut: int, distance: int) -> np.ndarray:
    """Groups of linked fingerprints, as the label of each.

    ``prints`` are distinct and sorted. With ``cut`` 0 the trie of all is joined with
    itself, else that of the first ``cut`` with that of the rest. Node pairs below
    which everything is in one group already can't join anything and are dropped too.
    """
    groups, n = Groups(len(prints)), len(prints)
    pair = (0, n, 0, n, 0) if not cut else (0, cut, cut, n, 0)
    todo = [np.array([pair], np.int64).T]
    while todo:
        alo, ahi, blo, bhi, depth = pairs = todo.pop()
        if pairs.shape[1] > STEP:
            todo += [pairs[:, STEP:], pairs[:, :STEP]]
            continue
        label, changes = groups.one_group()
        joined = (changes[ahi - 1] == changes[alo]) & (changes[bhi - 1] == changes[blo]) & (label[alo] == label[blo])
        few = (ahi - alo) * (bhi - blo) <= FEW
        small = pairs[:, few & ~joined]
        if small.shape[1]:
            wide = small[3] - small[2]
            sizes = (small[1] - small[0]) * wide
            owner = np.repeat(np.arange(len(sizes)), sizes)
            k = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            a, b = small[0][owner] + k // wide[owner], small[2][owner] + k % wide[owner]
            near = np.bitwise_count(prints[a] ^ prints[b]) <= distance
            groups.unite(a[near], b[near])
        alo, ahi, blo, bhi, depth = pairs = pairs[:, ~few & ~joined]
        if not pairs.shape[1]:
            continue
        # Both nodes' branches at the next bit: where the fingerprints with a one there begin.
        bit = np.uint64(1) << (BITS - 1 - depth).astype(np.uint64)
        above = ~((bit << np.uint64(1)) - np.uint64(1))
        amid = np.clip(np.searchsorted(prints, (prints[alo] & above) | bit), alo, ahi)
        bmid = np.clip(np.searchsorted(prints, (prints[blo] & above) | bit), blo, bhi)
        own = alo == blo
        children = []
        for a0, a1, b0, b1, keep in (
            (alo, amid, blo, bmid, True),
            (amid, ahi, bmid, bhi, True),
            (alo, amid, bmid, bhi, True),
            (amid, ahi, blo, bmid, ~own),  # of a node with itself, the same as the pair before
        ):
            ok = (a1 > a0) & (b1 > b0) & keep
            child = np.stack([a0, a1, b0, b1, depth + 1])[:, ok]
            # Bits spent so far, read off any two fingerprints below.
            first, second = prints[child[0]], prints[child[2]]
            prefix = ~((np.uint64(1) << (BITS - child[4]).astype(np.uint64)) - np.uint64(1))
            children.append(child[:, np.bitwise_count((first ^ second) & prefix) <= distance])
        todo.append(np.concatenate(children, axis=1))
    return groups.label


def near_links(fingerprints: DataFrame, distance: int = DISTANCE, most: int = SUBTRIE) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints at most ``distance`` bits apart.

    Chains of links stand for the pairs of a dense group, so their number stays in
    proportion to the fingerprints. ``fingerprints`` has one distinct, non-null
    ``fingerprint`` a row.
    """
    ship_package(fingerprints.sparkSession)
    roots = split_trie(fingerprints, most)
    pairs = near_roots(roots, distance)
    starts = np.array([p << (BITS - d) for p, d in roots], np.uint64)
    work = [[] for _ in roots]
    for number, (a, b) in enumerate(pairs):
        work[a].append(number)
        if b != a:
            work[b].append(number)
    sides = np.array([(a, b) for a, b in pairs], np.int64).reshape(-1, 2)

    @F.arrow_udf("array<int>")
    def work_of(prints: pa.Array) -> pa.Array:
        own = np.searchsorted(starts, prints.to_numpy(zero_copy_only=False).view(np.uint64), side="right") - 1
        return pa.array([work[i] for i in own], pa.list_(pa.int32()))

    def join(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        prints = np.sort(rows["fingerprint"].to_numpy().view(np.uint64))
        a, b = sides[key[0]]
        cut = int(np.searchsorted(prints, starts[b])) if a != b else 0
        label = join_subtries(prints, cut, distance) if cut < len(prints) else np.arange(len(prints))
        linked = np.flatnonzero(label != np.arange(len(prints)))
        return pd.DataFrame({"a": prints[linked].view(np.int64), "b": prints[label[linked]].view(np.int64)})

    dealt = fingerprints.select("fingerprint", F.explode(work_of("fingerprint")).alias("work"))
    return dealt.groupBy("work").applyInPandas(join, "a long, b long")


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE
) -> DataFrame:
    """The near-duplicate group of every row.

    Texts link when their fingerprints differ in at most ``distance`` bits; a group
    is what links connect. Returns ``id``, ``fingerprint`` (a long) and
    ``component_id``, the smallest id in the group; one row for each input row. A
    null id never names a group unless the group has no other.
    """
    rows = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    rows = stored(with_fingerprint(rows, "_text", shingle).select("_id", "fingerprint"), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("_id").alias("_least")), "distinct-fingerprints")
    linked = connected_components(near_links(distinct.select("fingerprint"), distance))
    grouped = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_least", F.coalesce("component", "fingerprint").alias("_component")
    )
    grouped = stored(grouped, "grouped-fingerprints")
    least = grouped.groupBy("_component").agg(F.min("_least").alias("component_id"))
    # As a table, so that Spark can split the join where very many rows share a fingerprint.
    names = stored(grouped.join(least, "_component").select("fingerprint", "component_id"), "components")
    return rows.join(names, "fingerprint").select(F.col("_id").alias(id), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", **parameters) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id.

    All columns stay as they are. Rows without an id are kept, as they can't be told
    apart, and so are rows that share the smallest id.
    """
    groups = near_duplicates(docs, id, **parameters)
    name = unused_name(docs, "dropped")
    dropped = stored(groups.where(F.col(id) != F.col("component_id")).select(F.col(id).alias(name)), "near-duplicates")
    return docs.join(dropped, F.col(id) == F.col(name), "left_anti")
