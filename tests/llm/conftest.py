"""Rows for the text operators' tests."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and river stone light under walking morning paper green window seven carry between almost".split()


def prose(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "ed", ",", "."]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, copies, repeated rows, and columns named like the operators' own."""
    long = prose(60_000, 1)
    rows = [
        (1, prose(120, 2)), (2, prose(120, 2)), (3, prose(120, 2).upper()), (4, None), (5, ""), (6, "   \n\t "), (7, long),
        (8, prose(100, 3) + " " + long[5000:6000]), (9, "é" * 300 + prose(80, 4)), (10, prose(5, 5)), (10, prose(5, 5)), (None, prose(90, 6)),
        (None, None), (11, "a"), (12, prose(200, 2)), (13, "x" * 1500), (14, "1234 -- !!"), (15, prose(80, 4) + " ÀÉ İß"),
    ]
    rows = [(i, t, "en", "s", len(t or ""), 1, "x", 7.0, "y") for i, t in rows]
    names = "doc_id long, text string, lang string, source string, n_chars long, fingerprint int, `group.size` string, n double, kept string"
    return spark.createDataFrame(rows, names)


@pytest.fixture(scope="session")
def empty_docs(odd_docs):
    return odd_docs.limit(0)
