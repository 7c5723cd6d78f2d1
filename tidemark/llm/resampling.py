"""Draw the documents that are most like a target, by importance resampling.

Texts are seen as runs of one to three words, hashed into buckets. What a bucket is
worth is the logarithm of how much more often the target has it than the corpus; a
document's weight is the sum over its runs. Random noise added to the weights makes the
highest scores a sample without replacement, in proportion to the documents' importance.

Only the few scores near the cutoff are sorted to find it: a quantile sketch brackets
them, and an exact count of those above proves the bracket right, or widens it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import ship_package, stored, text_of
from tidemark.llm.decontaminate import FOLD

BUCKETS = 10_000
#: Texts are taken in pieces of about so many bytes.
PIECE = 1 << 20
#: Values the sketch keeps on its lowest level: its ranks are off by about one in a thousand.
SKETCH = 2048
#: How far beside the wanted rank the first bracket reaches, as a share of all rows.
MARGIN = 0.002


def run_buckets(text: bytes) -> Iterator[np.ndarray]:
    """The buckets of all runs of one to three words of a text, piece by piece.

    Words are runs of digits, letters and anything beyond ASCII, with A-Z lower-cased. A
    run's hash goes on from that of the run without its last word, also across pieces.
    """
    folded, start = text.translate(FOLD), 0
    one: list[int] = []  # hash of the last word so far, and of the last two
    two: list[int] = []
    while start < len(folded):
        end = folded.find(b" ", start + PIECE)
        end = len(folded) if end < 0 else end
        words, start = folded[start:end].split(), end
        if not words:
            continue
        spaced = [b" " + word for word in words]
        ones = list(map(crc32, words))
        twos = list(map(crc32, spaced[1 - len(one) :], one + ones))
        threes = list(map(crc32, spaced[2 - len(one) - len(two) :], two + twos))
        one, two = ones[-1:], (two + twos)[-1:]
        yield np.fromiter(chain(ones, twos, threes), np.uint32, len(ones) + len(twos) + len(threes)) % BUCKETS


def bucket_counts(docs: DataFrame, text: str = "text") -> list[int]:
    """How many runs of all texts fall into each bucket. Each task counts its own texts first."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for body in batch.column(0):
                for buckets in run_buckets(body.as_py()):
                    total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS), pa.int32()), pa.array(total)], ["bucket", "n"])

    counted = docs.select(text_of(text).cast("binary")).mapInArrow(count, "bucket int, n long")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()  # one row for each bucket
    counts = [0] * BUCKETS
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """What a run in each bucket is worth, in thousandths: positive where the target has more of them."""
    in_corpus, in_target = sum(corpus) + BUCKETS, sum(target) + BUCKETS
    return [math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in zip(corpus, target, strict=True)]


def weigh(docs: DataFrame, gains: list[int], text: str = "text", into: str = "importance") -> DataFrame:
    """Add a struct column with the text's ``n_words``, ``n_features`` (runs of words) and ``weight``.

    A null or empty text has none, and weight 0.
    """
    ship_package(docs.sparkSession)
    worth = docs.sparkSession.sparkContext.broadcast(np.array(gains, np.int64))

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def look_up(texts: pa.Array) -> pa.Array:
        features, weights = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for i, body in enumerate(texts):
            for buckets in run_buckets(body.as_py()):
                features[i] += len(buckets)
                weights[i] += worth.value[buckets].sum()
        words = np.where(features > 0, features // 3 + 1, 0)  # n words have 3n - 3 runs, and one word has one
        return pa.StructArray.from_arrays([pa.array(a) for a in (words, features, weights)], ["n_words", "n_features", "weight"])

    return docs.withColumn(into, look_up(text_of(text).cast("binary")))


def noise(id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for an id whenever and wherever it is computed."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), text_of(id.cast("string"))), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def bracket(scores: DataFrame, wanted: int, total: int, margin: float = MARGIN) -> tuple[int, int, int]:
    """The least and greatest score between which the ``wanted``-th highest lies, and how many rows are higher.

    The sketch proposes them; exact counts decide whether they hold, or a wider pair is tried.
    """
    sketch = scores.agg(F.kll_sketch_agg_bigint("score", SKETCH).alias("sketch")).first()["sketch"]
    one = scores.sparkSession.range(1).select(F.lit(bytes(sketch)).alias("sketch"))
    while True:
        ends = [max(0.0, 1 - wanted / total - margin), min(1.0, 1 - wanted / total + margin)]
        low, high = one.select(*(F.kll_sketch_get_quantile_bigint("sketch", F.lit(end)) for end in ends)).first()
        above, reached = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < wanted <= reached:
            return low, high, above
        margin *= 4


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, counted from 1 in the given order. Every task sorts and numbers a range of its own."""
    at = F.monotonically_increasing_id()  # the task in the high bits, the row from 0 in the lower 33
    rows = stored(rows.orderBy(*order).withColumn("_at", at), "ranked").withColumn("_task", F.shiftright("_at", 33))
    tasks = rows.groupBy("_task").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    shifts = tasks.select("_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return rows.join(F.broadcast(shifts), "_task").withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by their likeness to ``target``.

    Returns one row for each input row: ``id``, ``n_words``, ``n_features``, ``weight``,
    ``score`` (weight and noise) and ``rank``, from 1 for the highest score; null if the
    document is not drawn. Of equal scores the smaller id comes first, null before all.
    Repeated rows count each. A null text is empty, and so never drawn unless
    ``least_words`` is 0.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    found = weigh(docs.select(F.col(id).alias("_id"), F.col(text).alias("_text")), gains, "_text", into="_importance")
    score = (F.col("_importance.weight") + noise(F.col("_id"), seed)).alias("score")
    scored = stored(found.select("_id", "_importance.*", score), "scored")
    long_enough = F.col("n_words") >= least_words
    candidates = scored.where(long_enough)
    total = candidates.count()
    wanted = percent * total // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long")).withColumnRenamed("_id", id)
    low, high, above = bracket(candidates, wanted, total)
    order = F.desc("score"), F.asc("_id")
    surely = ranked(candidates.where(F.col("score") > high), *order)
    near = ranked(candidates.where(F.col("score").between(low, high)), *order).withColumn("rank", F.col("rank") + above)
    near = near.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    rest = scored.where(~long_enough | (F.col("score") < low)).withColumn("rank", F.lit(None).cast("long"))
    return surely.unionByName(near).unionByName(rest).withColumnRenamed("_id", id)
