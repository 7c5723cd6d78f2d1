"""Decontamination against looking at every run of words."""

import re

from tidemark.llm import decontaminate as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        parts = words(passage)
        length = min(window, len(parts))
        for i in range(len(parts) - length + 1 if parts else 0):
            for at in range(len(own) - length + 1):
                if own[at : at + length] == parts[i : i + length]:
                    hit |= set(range(at, at + length))
                    found.add(str(item or "") if item != 0 else "0")
    return len(own), len(hit), sorted(found)


def test_finds_every_window(spark, odd_docs, monkeypatch):
    rows = [r for r in odd_docs.select("doc_id", "text").collect() if len(r.text or "") < 5000]
    text = rows[0].text
    items = [
        (0, " ".join(text.split()[20:45])), (1, "The  river, of stone"), (2, None), (3, "--"), (3, text[300:420].upper()), (None, "éé " * 9),
        (4, "ÀÉ İß"), (5, "x" * 1500), (10, " ".join(text.split()[50:59])),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(i, r.text) for i, r in enumerate(rows)], "doc_id long, text string")
    expected = {i: plain(r.text, items, 10) for i, r in enumerate(rows)}
    for block in (d.BLOCK_BYTES, 400):  # in one scan, and in several
        monkeypatch.setattr(d, "BLOCK_BYTES", block)
        found = d.find_leaks(docs, benchmark).collect()
        assert {r.doc_id: (r.leaks.n_words, sum(s.end - s.start for s in r.leaks.spans), r.leaks["items"]) for r in found} == expected


def test_removes_documents_or_spans(spark, odd_docs, empty_docs):
    text = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, f"Before it, {text.upper()}! And after."), (2, "two three"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, text)], "item_id long, text string")
    assert [r.doc_id for r in d.decontaminate(docs, benchmark).collect()] == [2, 3]
    assert [r.text for r in d.decontaminate(docs, benchmark, remove="spans").collect()] == ["Before it, ! And after.", "two three", None]
    assert d.decontaminate(odd_docs, benchmark).columns == odd_docs.columns
    assert d.decontaminate(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
    assert d.decontaminate(empty_docs, benchmark).count() == 0


def test_words_of_long_texts_are_hashed_in_pieces(monkeypatch):
    folded = (b"some words " + b"z" * 300 + b" ") * 50
    whole = d.word_hashes(folded, *d.words_of(folded))
    monkeypatch.setattr(d, "PIECE", 64)
    assert (d.word_hashes(folded, *d.words_of(folded)) == whole).all() and len(whole) == 150


def test_columns_named_like_the_working_ones_stay(spark):
    docs = spark.createDataFrame([(1, "a b", 5, 6)], "doc_id long, text string, leaks int, _leaks int")
    benchmark = spark.createDataFrame([(9, "b c")], "item_id long, text string")
    assert [tuple(r) for r in d.decontaminate(docs, benchmark).collect()] == [(1, "a b", 5, 6)]


def test_items_that_share_or_repeat_a_window():
    items = [("a", b"x y x y x y"), ("b", b"y x"), ("c", b"X, Y"), ("d", b""), ("e", b"y")]
    n, spans, found = d.Passages(items, 2).scan(b"q x y q")
    assert (n, spans, found) == (4, [(1, 3)], {"a", "c", "e"})
