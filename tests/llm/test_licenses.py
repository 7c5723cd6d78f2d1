"""Licence scans against a plain search for phrases, and against edited notices."""

import re

import pytest

from tidemark.llm.licenses import NAMES, NOTICES, Template, find_licenses
from tidemark.llm.queries import document_licenses
from tidemark.sources.tables import read_table

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text):
    words = words_of(text)
    places = [
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def licenses(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [(s.label, s.start, s.end, round(s.score, 2)) for s in r.licenses if s.size > 4] for r in find_licenses(docs).collect()}


def test_names_in_odd_texts(spark, odd_docs):
    # Made up for the test: names in all spellings, side by side, cut off, and joined with letters beyond ASCII.
    texts = ["MIT License", "the mit--LICENSE mit license", "mit", "license mit", "General Public\nLicense general public", "é mit licenseé mit license",
             "apache license " * 300, "admit license", "MITK license", None, "", " ,"]
    docs = odd_docs.select("doc_id", "text", "kept").unionByName(
        spark.createDataFrame([(i % 3, t, "y") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    )
    names = [t for t in NAMES if t.text.lower() in PHRASES]
    found = []
    for r in find_licenses(docs, names).collect():
        starts = [s.start for s in r.licenses]
        labels = ",".join(sorted({s.label for s in r.licenses}))
        found.append((r.doc_id, r.n_words, len(starts), min(starts, default=None), max(starts, default=None), labels))
    assert sorted(found, key=str) == sorted(((r.doc_id, *expected(r.text)) for r in docs.collect()), key=str)


def test_notices_are_found_whole_edited_and_moved(spark):
    mit, isc = NOTICES[0].text, NOTICES[4].text
    words = mit.split()
    edited = " ".join(words[:30] + ["really"] + words[30:60] + words[61:])  # a word added, another left out
    n, m = len(words_of(mit)), len(words_of(isc))
    found = licenses(spark, mit.upper(), f"so it goes {edited} and on", " ".join(words[:50]), f"{isc}\n{isc}", mit[::-1])
    assert found[0] == [("mit", 0, n, 1.0)]
    [(label, start, end, score)] = found[1]
    assert (label, start, end) == ("mit", 3, 3 + n) and 0.8 <= score < 1
    assert found[2] == found[4] == []
    assert found[3] == [("isc", 0, m, 1.0), ("isc", m, 2 * m, 1.0)]


def test_templates_without_enough_words_are_refused(spark, empty_docs):
    assert find_licenses(empty_docs).count() == 0
    with pytest.raises(ValueError, match="at least 2 words"):
        find_licenses(empty_docs, [Template("x", "license")])


def test_job_over_the_documents(spark, small):
    docs = read_table(spark, small, "documents").select("doc_id", "text").collect()
    rows = document_licenses(spark, small).collect()
    found = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows]
    assert sorted(found) == sorted((r.doc_id, *expected(r.text)) for r in docs)
    for r in rows:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and (r.score > 0) == bool(r.labels)
