"""Runs of repeated words against a comparison of every word with those a period later."""

import random

import numpy as np
import pytest

from tidemark.llm.periodicity import collapse_runs, fragments, tiles


def expected(words):
    """(start, period, length) of every run, and the text that is left."""
    runs, seen = [], set()
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            if j > i and length >= max(6, 4 * p) and (i, length) not in seen:  # not a multiple of a shorter period
                seen.add((i, length))
                runs.append((i, p, length))
            i = j + 1
    gone = {k for s, p, n in runs for k in range(s + p, s + n)}
    return sorted(runs), " ".join(w for k, w in enumerate(words) if k not in gone)


def looped(seed):
    """Random words, some of them made to repeat what stands before them."""
    pick = random.Random(seed)
    words = [pick.choice("ab" if seed % 3 else "abcdefghijklmnop") for _ in range(pick.randrange(160))]
    for _ in range(pick.randrange(4)):
        if words:
            start, period = pick.randrange(len(words)), pick.randint(1, 1 + len(words) // pick.randint(3, 12))
            for i in range(start + period, pick.randint(start, len(words))):
                words[i] = words[i - period]
    return words


def found(docs):
    return {r.doc_id: ([tuple(run) for run in r.periodic.runs], r.periodic.text) for r in collapse_runs(docs).collect()}


def test_looped_texts(spark):
    texts = {i: looped(i) for i in range(600)}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    assert found(docs) == {i: expected(w) for i, w in texts.items()}


@pytest.mark.parametrize("period", [1, 2, 31, 977])
def test_a_run_across_many_tiles_is_one(spark, period):
    words = [f"w{i}" for i in range(500)] + [f"x{i % period}" for i in range(20_000)] + [f"y{i}" for i in range(500)]
    runs, text = found(spark.createDataFrame([(1, "\n".join(words))], "doc_id long, text string"))[1]
    assert runs == [(500, period, 20_000)]
    assert text.split() == words[: 500 + period] + words[-500:]


def test_texts_without_repetitions_have_no_tiles():
    assert list(tiles(np.arange(50_000, dtype=np.uint32))) == []
    assert [f for t in tiles(np.zeros(9, np.uint32)) for f in fragments(*t)]


def test_odd_documents(spark, odd_docs, empty_docs):
    # Made up for the test: all kinds of white space between repeated words.
    loops = spark.createDataFrame([(20, " a\tb\na  b\x0ba b\ra b\x0c"), (20, "a b" * 9), (None, "é " * 7), (21, "  " * 7)], "doc_id long, text string")
    docs = odd_docs.unionByName(loops, allowMissingColumns=True)
    out = collapse_runs(docs)
    assert out.columns == [*docs.columns, "periodic"] and collapse_runs(empty_docs).count() == 0

    def words(text):
        return [w.decode() for w in (text or "").encode().split()]

    rows = [(r.doc_id, r.kept, [tuple(run) for run in r.periodic.runs], r.periodic.text) for r in out.where("doc_id IS DISTINCT FROM 7").collect()]
    texts = docs.where("doc_id IS DISTINCT FROM 7").collect()  # the plain comparison takes too long for the longest text
    assert sorted(rows, key=str) == sorted(((r.doc_id, r.kept, *expected(words(r.text))) for r in texts), key=str)
