"""Importance resampling against a plain count and sort of all runs of words."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tidemark.llm.queries import corpus_sample
from tidemark.llm.resampling import bracket, ranked, resample
from tidemark.sources.tables import read_table

TARGET = "target_id long, text string"


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, least_words):
    texts = [(i, *runs(t)) for i, t in docs]
    corpus, wanted = Counter(b for *_, own in texts for b in own), Counter(b for t in target for b in runs(t)[1])
    S, T = corpus.total() + 10_000, wanted.total() + 10_000
    out = []
    for i, n_words, own in texts:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * S / ((corpus[b] + 1) * T))) for b in own)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((i, n_words, len(own), weight, weight + noise))
    drawn = sorted((r for r in out if r[1] >= least_words), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    ranks = Counter((r, n + 1) for n, r in enumerate(drawn[: percent * len(drawn) // 100]))
    rest = Counter(out) - Counter(r for r, _ in ranks.elements())
    return ranks + Counter((r, None) for r in rest.elements())


def found(rows):
    return Counter(((r[0], r.n_words, r.n_features, r.weight, r.score), r["rank"]) for r in rows.collect())


@pytest.mark.parametrize(("percent", "least_words"), [(5, 20), (50, 0), (100, 1), (0, 0)])
def test_odd_documents(spark, odd_docs, percent, least_words):
    target = ["stone light under the river", None, "", "seven"]
    drawn = resample(odd_docs, spark.createDataFrame([(1, t) for t in target], TARGET), percent, least_words)
    assert found(drawn) == expected([(r.doc_id, r.text) for r in odd_docs.collect()], target, percent, least_words)


def test_empty_tables(spark, odd_docs, empty_docs):
    none = spark.createDataFrame([], TARGET)
    assert resample(empty_docs, none).count() == 0
    assert found(resample(odd_docs, none, 50)) == expected([(r.doc_id, r.text) for r in odd_docs.collect()], [], 50, 20)


def test_a_bracket_too_narrow_is_widened(spark):
    scores = spark.range(5000).select((F.col("id") % 7).alias("score"))
    low, high, above = bracket(scores, 2500, 5000, margin=0.0)
    assert above == scores.where(F.col("score") > high).count() < 2500 <= scores.where(F.col("score") >= low).count()


def test_ranks_are_gapless_across_tasks_and_ties(spark):
    rows = ranked(spark.range(0, 3000, 1, 7).select("id", (F.col("id") % 3).alias("score")), F.desc("score"), F.asc("id")).collect()
    order = sorted((-r.score, r.id) for r in rows)
    assert sorted((r["rank"], (-r.score, r.id)) for r in rows) == list(enumerate(order, 1))


def test_job_over_the_documents(spark, small):
    docs = [tuple(r) for r in read_table(spark, small, "documents").select("doc_id", "text").collect()]
    target = [r.text for r in read_table(spark, small, "benchmark").collect()]
    rows = corpus_sample(spark, small)
    assert rows.columns[:5] == ["doc_id", "n_features", "weight", "score", "rank"]
    assert found(rows) == expected(docs, target, 5, 20)
