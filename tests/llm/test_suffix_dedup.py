"""Removal of repeated passages against a table of all windows."""

import random
from collections import Counter

import pytest

from tidemark.llm import suffix_dedup
from tidemark.llm.suffix_dedup import common_prefix, cut_repeats, sorted_suffixes


def plain(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        yield bytes(b for b, g in zip(t, gone, strict=True) if not g), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


def test_sorting_strings():
    pick = random.Random(1)
    strings = [bytes(pick.choice(b"ab") for _ in range(pick.randint(0, 90))) for _ in range(400)]
    strings += [b"a" * 50 + s for s in strings[:200]] + strings[:50]
    order, common = sorted_suffixes(strings)
    assert sorted(order) == list(range(len(strings)))
    assert [strings[i] for i in order] == sorted(strings)
    assert common == [0] + [common_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:], strict=False)]


@pytest.mark.parametrize("limits", [{}, {"most_snippets": 1}])
def test_passages_planted_in_other_texts(spark, limits):
    pick = random.Random(2)
    noise = lambda n: "".join(pick.choice("abcdefgh é") for _ in range(n))
    passages = [noise(n) for n in (39, 40, 41, 60, 200)]
    texts = []
    for _ in range(60):
        parts = [noise(pick.randint(0, 60))]
        for _ in range(pick.randint(0, 3)):
            whole = pick.choice(passages)
            cut = pick.randint(0, 20)
            parts += [whole[cut:] if pick.random() < 0.5 else whole[: len(whole) - cut], noise(pick.randint(0, 30))]
        texts.append("".join(parts))
    texts += ["ab" * 60, "c" * 45, texts[0], texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.unique for r in cut_repeats(docs, length=40, gram=10, **limits).collect()}
    for i, (kept, spans) in enumerate(plain([t.encode() for t in texts], 40)):
        assert (bytes(found[i].text), found[i].n_spans) == (kept, spans), i
        assert found[i].n_bytes - found[i].n_removed == len(kept)


def test_snippets_of_a_common_passage_are_sorted_in_small_groups(spark, monkeypatch):
    pick, sizes, compare = random.Random(3), [], suffix_dedup._compare
    noise = lambda n: "".join(pick.choice("abcdefgh ") for _ in range(n))

    def counted(snippets, *limits):
        sizes.extend(r["count"] for r in snippets.groupBy("gram").count().collect())
        return compare(snippets, *limits)

    monkeypatch.setattr(suffix_dedup, "_compare", counted)
    passage = noise(450)
    texts = [noise(pick.randint(300, 400)) + passage[pick.randint(0, 30) :] + noise(300) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.unique for r in cut_repeats(docs).collect()}
    for i, (kept, spans) in enumerate(plain([t.encode() for t in texts], 400)):
        assert (bytes(found[i].text), found[i].n_spans) == (kept, spans), i
    assert max(sizes) <= 250


def test_odd_rows(odd_docs, empty_docs):
    rows = odd_docs.select("doc_id", "text").where("length(text) < 5000 or text is null")
    texts = [(r.doc_id, (r.text or "").encode()) for r in rows.collect()]
    found = cut_repeats(rows).collect()
    expected = [(i, kept) for (i, _), (kept, _) in zip(texts, plain([t for _, t in texts], 400), strict=True)]
    assert sorted(((r.doc_id, bytes(r.unique.text)) for r in found), key=str) == sorted(expected, key=str)
    whole = cut_repeats(odd_docs)
    assert whole.columns == [*odd_docs.columns, "unique"] and whole.count() == odd_docs.count()
    assert cut_repeats(empty_docs).count() == 0


def test_columns_named_like_the_working_ones_stay(spark):
    docs = spark.createDataFrame([(1, "abcdefgh" * 9, 5, 6, 7)], "doc_id long, text string, parts int, _key int, _doc int")
    row = cut_repeats(docs, length=40, gram=10).first()
    assert tuple(row)[:5] == (1, "abcdefgh" * 9, 5, 6, 7) and row.unique.n_removed == 64 + 8
