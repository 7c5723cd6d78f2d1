"""Exact deduplication against grouping by text in plain Python."""

from collections import defaultdict

from tidemark.llm.exact_dedup import LEAST_BITS, MOST_BITS, ROW_BITS, drop_copies, filter_size, mark_copies, split_repeats
from tidemark.llm.queries import document_copies
from tidemark.sources.tables import read_table


def fold(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[fold(text)].append(i)
    return sorted(
        ((i, max((x for x in own if x is not None), default=None), len(own)) for own in groups.values() for i in own), key=str
    )


def test_marks_every_row_of_odd_texts(odd_docs):
    found = mark_copies(odd_docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found), key=str) == expected([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_a_filter_too_small_changes_nothing(odd_docs):
    crowded = mark_copies(odd_docs, filter_bits=ROW_BITS)
    assert sorted(map(str, crowded.collect())) == sorted(map(str, mark_copies(odd_docs).collect()))


def test_a_filter_grows_with_the_texts_and_is_sent_in_slices(odd_docs):
    assert filter_size(0) == LEAST_BITS and filter_size(10**12) == MOST_BITS
    assert 16 * 10**8 <= filter_size(10**8) <= 32 * 10**8
    whole = [sorted(map(str, half.collect())) for half in split_repeats(odd_docs, filter_bits=8 * ROW_BITS)]
    sliced = [sorted(map(str, half.collect())) for half in split_repeats(odd_docs, filter_bits=8 * ROW_BITS, slice_bits=2 * ROW_BITS)]
    assert sliced == whole and all(whole)


def test_dropping_keeps_one_whole_row_of_each_text(odd_docs, empty_docs):
    kept = drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    assert sorted(fold(r.text) for r in rows) == sorted({fold(r.text) for r in odd_docs.collect()})
    assert {r.doc_id for r in rows if fold(r.text) == ""} == {5}
    assert drop_copies(empty_docs).count() == mark_copies(empty_docs).count() == 0


def test_job_over_the_documents(spark, small):
    docs = read_table(spark, small, "documents").select("doc_id", "text").collect()
    found = document_copies(spark, small).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found), key=str) == expected([tuple(r) for r in docs])
