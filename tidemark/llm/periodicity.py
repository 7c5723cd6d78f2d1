"""Find and collapse stretches of text that repeat with a fixed period, such as looped lines.

Periods are taken by octaves, from a power of two up to the next one. For each octave a
document is cut into overlapping tiles as long as some periods, so that a long document is
spread over many tasks. A tile is solved by itself: the Z-function at a boundary in it tells
for all periods at once how far the text agrees with itself. The fragments are then
shuffled by document and period, and stitched together where they meet.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import ship_package, stored, text_of

#: A run repeats its period at least so often, and has at least so many words.
REPEATS, LEAST = 4, 6
#: Words compared at once when looking for boundaries with a period near them.
GRAM = 8
#: A tile has so many boundaries, and so many words at least.
BOUNDARIES, TILE = 8, 512
STEP = np.uint64(0x9E3779B97F4A7C15)

TILES = "array<struct<octave: int, start: int, boundaries: binary, words: binary>>"
FRAGMENTS = "array<struct<period: int, first: int, last: int>>"
RUNS = "array<struct<start: long, period: long, length: long>>"


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word; equal words have equal numbers."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    return np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words))


def tiles(words: np.ndarray) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Octave, first word's place, boundaries in it, and words, of each tile that can hold a run.

    In an octave from P on, boundaries are P words apart. A run of period p agrees with
    itself, p words on, over at least 3P words, so the next 2P words do so after one of them:
    boundaries where not even the first few of these words agree are passed over.
    """
    grams, length, octave = words.astype(np.uint64), 1, 1
    while REPEATS * octave <= len(words):
        while length < min(2 * octave, GRAM):
            grams, length = grams[:-length] * STEP + grams[length:], 2 * length
        later = grams[octave:]
        rows = -(-len(later) // octave)
        if rows * octave > len(later):
            later = np.append(later, np.zeros(rows * octave - len(later), np.uint64))
        agree = (grams[: rows * octave : octave, None] == later.reshape(rows, octave)).any(axis=1)
        if agree.any():
            boundaries = np.flatnonzero(agree) * octave
            step = max(BOUNDARIES * octave, TILE)
            for own in np.split(boundaries, np.flatnonzero(np.diff(boundaries // step)) + 1):
                # One octave before the first boundary, and five from the last: what a run needs to go on in the next tile.
                start = max(0, int(own[0]) - octave)
                yield octave, start, (own - start).astype(np.int32).tobytes(), words[start : own[-1] + 5 * octave].tobytes()
        octave *= 2


def z_function(s: Sequence[int]) -> list[int]:
    """For every place, how many items from there on are those that ``s`` begins with."""
    n, z, left, right = len(s), [0] * len(s), 0, 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        if i + k >= right:
            while i + k < n and s[k] == s[i + k]:
                k += 1
            left, right = i, i + k
        z[i] = k
    return z


def fragments(octave: int, start: int, boundaries: bytes, words: bytes) -> Iterator[tuple[int, int, int]]:
    """Period, first and last place (excluded) of the stretches in a tile whose words equal those a period later.

    Leaves out periods that only repeat a shorter one. Of the others, only one can hold for
    two octaves from a boundary on: two would make a shorter one. So boundaries that a found
    stretch covers so far need no look of their own.
    """
    tile, covered = np.frombuffer(words, np.uint32), 0

    def agreeing(places: np.ndarray) -> int:
        return len(places) if places.all() else int(places.argmin())

    for at in np.frombuffer(boundaries, np.int32).tolist():
        if at + 2 * octave <= covered:
            continue
        ahead = z_function(tile[at : at + 5 * octave].tolist())
        found = [p for p in range(octave, min(2 * octave, len(ahead))) if ahead[p] >= 2 * octave]
        if not found:
            continue
        shortest = next(p for p in range(1, 2 * octave + 1) if p + ahead[p] >= 2 * octave)
        own = [p for p in found if p == shortest or p % shortest]
        period = own[0] if own else shortest
        last = at + agreeing(tile[at:-period] == tile[at + period :])
        if own:
            first = at - agreeing((tile[:at] == tile[period : at + period])[::-1])
            yield period, start + first, start + last
            covered = last
        else:
            covered = last + period - 2 * octave


def stitched(found: DataFrame) -> DataFrame:
    """Runs of each ``_row`` from fragments (``_row``, ``period``, ``first``, ``last``) that touch or overlap."""
    along = Window.partitionBy("_row", "period").orderBy("first")
    reached = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.withColumn("_new", F.coalesce((F.col("first") > reached).cast("int"), F.lit(0)))
    runs = apart.withColumn("_run", F.sum("_new").over(along)).groupBy("_row", "period", "_run").agg(
        F.min("first").cast("long").alias("start"), (F.max("last") - F.min("first") + F.col("period")).cast("long").alias("length")
    )
    long_enough = F.col("length") >= F.greatest(F.lit(LEAST), REPEATS * F.col("period"))
    return runs.where(long_enough).select("_row", "start", F.col("period").cast("long").alias("period"), "length")


def collapsed(text: bytes, runs: Sequence[dict]) -> bytes:
    """The words outside runs and those of each run's first period, joined by one space."""
    words = text.split()
    drop = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        drop[run["start"] + run["period"]] += 1
        drop[run["start"] + run["length"]] -= 1
    return b" ".join([word for word, d in zip(words, np.cumsum(drop).tolist(), strict=False) if not d])


def collapse_runs(docs: DataFrame, text: str = "text", into: str = "periodic") -> DataFrame:
    """Add a struct column with the ``runs`` of every text and the ``text`` without their repetitions.

    Words stand between ASCII white space. A run is a stretch of words with a smallest period,
    at least four periods and six words long, that no neighbouring word continues. ``runs``
    is an array of ``start`` (words from 0), ``period`` and ``length``, in that order. The
    text keeps the first period of each run; its words are joined by one space. All other
    columns and rows stay as they are. A null or empty text has no runs and becomes empty.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(TILES)
    def cut(texts: pa.Array) -> pa.Array:
        names = {"octave": pa.int32(), "start": pa.int32(), "boundaries": pa.binary(), "words": pa.binary()}
        rows = [[dict(zip(names, tile, strict=True)) for tile in tiles(word_numbers(body.as_py().split()))] for body in texts]
        return pa.array(rows, pa.list_(pa.struct(list(names.items()))))

    cut = cut.asNondeterministic()  # so that Spark doesn't run it again to filter by its result

    @F.arrow_udf(FRAGMENTS)
    def solve(found: pa.Array) -> pa.Array:
        rows = [[dict(zip(("period", "first", "last"), f, strict=True)) for f in fragments(**tile.as_py())] for tile in found]
        return pa.array(rows, pa.list_(pa.struct([(n, pa.int32()) for n in ("period", "first", "last")])))

    @F.arrow_udf("string")
    def collapse(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([collapsed(t.as_py(), r.as_py()).decode() for t, r in zip(texts, runs, strict=True)], pa.string())

    def result(rows: DataFrame, runs: Column, left: Column) -> DataFrame:
        return rows.select("_doc.*", F.struct(runs.cast(RUNS).alias("runs"), left.alias("text")).alias(into))

    body = text_of(F.col("_doc").getField(text))
    # Most texts have no tile that can hold a run. Only the others are written down and shuffled.
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"), cut(text_of(text).cast("binary")).alias("_tiles"))
    some = F.size("_tiles") > 0
    tiled = stored(whole.where(some).withColumn("_row", F.monotonically_increasing_id()), "tiled")
    dealt = tiled.select("_row", F.explode("_tiles").alias("_tile")).repartition("_row", "_tile.octave", "_tile.start")
    runs = stitched(dealt.select("_row", F.inline(solve("_tile"))))
    runs = runs.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("_found"))
    tiled = tiled.drop("_tiles").join(runs, "_row", "left").withColumn("_found", F.coalesce("_found", F.array().cast(RUNS)))
    with_runs = result(tiled, F.col("_found"), collapse(body.cast("binary"), "_found"))
    one_space = F.trim(F.regexp_replace(body, r"[\x20\x09-\x0D]+", " "))
    return result(whole.where(~some), F.array(), one_space).unionByName(with_runs)
