"""Each stage of the corpus pipeline on its own, over odd rows."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.sources.tables import read_table


@pytest.fixture(scope="module")
def stages():
    return dict(corpus_pipeline.STAGES)


def ids(docs):
    return sorted((r.doc_id for r in docs.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_language_stage_drops_only_texts_without_letters(spark, odd_docs, empty_docs, small, stages):
    stage = stages["language identification"]
    docs = odd_docs.where("doc_id in (1, 2, 4, 5, 6, 7, 14)")
    kept = stage(spark, docs, small)
    assert kept.columns == docs.columns and ids(kept) == [1, 2, 7]
    assert stage(spark, empty_docs, small).count() == 0


def test_copies_leave_one_document_each(spark, odd_docs, empty_docs, small, stages):
    exact, near = stages["exact deduplication"], stages["near-duplicate removal"]
    docs = odd_docs.where("doc_id in (1, 2, 3, 4, 5, 10, 12)")
    kept = exact(spark, docs, small)
    assert kept.columns == docs.columns and ids(kept) == [3, 5, 10, 12]
    text = "one two three four five six seven eight nine ten"
    rows = [(7, text, "en", "s", 1), (8, text + " ", None, None, None), (9, "something else entirely, of other words", "en", "s", 1)]
    close = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert ids(near(spark, close, small)) == [7, 9]
    assert exact(spark, empty_docs, small).count() == near(spark, empty_docs, small).count() == 0


def test_benchmark_stage_drops_documents_with_a_passage(spark, odd_docs, empty_docs, small, stages):
    stage = stages["benchmark decontamination"]
    item = read_table(spark, small, "benchmark").where("size(split(text, ' ')) > 12").first().text
    leaked = odd_docs.where("doc_id = 1").withColumns({"doc_id": F.lit(99), "text": F.lit(f"see {item}")})
    kept = stage(spark, odd_docs.union(leaked), small)
    assert kept.columns == odd_docs.columns and ids(kept) == ids(odd_docs)
    assert stage(spark, empty_docs, small).count() == 0


def test_packing_stage_fills_sequences_without_gaps(spark, odd_docs, empty_docs, small, stages):
    stage = stages["sequence packing"]
    packed = stage(spark, odd_docs, small).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in odd_docs.select("doc_id").collect()}
    sequences = defaultdict(list)
    for r in packed:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096
    assert stage(spark, empty_docs, small).count() == 0
