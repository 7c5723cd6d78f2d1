"""Tokens against the tokenizer itself, and the layout of packed sequences."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.packing import WordEncoder, pack, token_pieces
from tidemark.llm.queries import TOKENIZER, tokenizer_definition
from tidemark.sources.tables import read_table

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

ODD = [
    "", " ", "It's DON'T we'll", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "x\u00a0y\u2003z\x1cq\x85r", "e\u0301 É ÀÉ İß Σας ΟΔΟΣ",
    "1234 5,6.7", "中文 字 🙂🙂 a🙂b", "\u0301start", "a\x00b \ufffd", "tab\tnew\nline\r\n", "<p>Hello</p> < | >", "ﬁ ½ K", "'s' 'T'll",
]


def test_words_make_up_the_tokens_of_a_text(spark, small):
    from tokenizers import Tokenizer

    tokenizer, encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)), WordEncoder(tokenizer_definition())
    for text in ODD + [r.text for r in read_table(spark, small, "documents").collect()]:
        ids = np.frombuffer(encoder.encode(text.encode()), np.uint32).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text[:80]


def test_pieces_and_sequences(spark, odd_docs, empty_docs):
    pieces = token_pieces(odd_docs, tokenizer_definition(), length=512)
    packed = pack(pieces, length=512).collect()
    assert len(packed) == pieces.count()
    sequences = defaultdict(list)
    for r in packed:
        assert r.length == len(r["ids"]) // 4 and r.start == r.piece * 512
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        ends = [a + n for a, n in sorted(own)]
        assert [a for a, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 512
    empty = pieces.where("doc_id in (4, 5, 6)").collect()
    assert [bytes(r["ids"]) for r in empty] == [b"\1\0\0\0"] * 3
    assert pack(token_pieces(empty_docs, tokenizer_definition())).count() == 0


def test_few_sequences(spark):
    pieces = spark.range(20_000).select((F.pmod(F.xxhash64("id"), F.lit(4096)) + 1).alias("length"))
    packed = pack(pieces).agg(F.countDistinct("sequence_id").alias("n"), F.sum("length").alias("tokens")).first()
    assert packed.n <= 1.02 * packed.tokens / 4096
