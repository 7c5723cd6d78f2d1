"""Pack tokenized documents into training sequences by online best-fit in bounded space.

Pieces arrive one after another; each enters the open sequence with the least
space that takes it. A fixed number of sequences is open. They are keyed by free
space in a bitset, so the best one is found by a shift and a lowest-bit test. When
a new one must open and none is left, the fullest closes.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import ship_package, stored, text_of

SEQUENCE = 4096
#: Sequences open at a time in one task. What they hold at its end stays as it is.
OPEN = 256
#: Pieces that one task packs.
TASK_PIECES = 50_000
#: Encoded words a Python worker remembers, about 150 bytes each. Every core has a worker of its own.
REMEMBERED = 100_000
#: In UTF-8, what only the tokenizer itself reads right: perhaps a special token, white space
#: inside a word, or a character past the Latin ones (from U+0250 on, and U+0130, whose lower case is two).
ODD_WORD = re.compile(rb"<|\xc2[\x85\xa0]|\xc4\xb0|\xc9[\x90-\xbf]|[\xca-\xff]")


class OpenSequences:
    """A bounded number of open sequences, the free space of each a bit in an integer."""

    def __init__(self, length: int, most: int) -> None:
        self.length, self.most = length, most
        self.free, self.at, self.n_open, self.n = 0, defaultdict(list), 0, 0

    def _take(self, free: int) -> int:
        sequence = self.at[free].pop()
        if not self.at[free]:
            self.free ^= 1 << free
        self.n_open -= 1
        return sequence

    def put(self, size: int) -> tuple[int, int]:
        """Place a piece of 1 to ``length`` tokens; returns its sequence and offset there."""
        if fitting := self.free >> size:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.n_open == self.most:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
            free, sequence = self.length, self.n
            self.n += 1
        if left := free - size:
            self.at[left].append(sequence)
            self.free |= 1 << left
            self.n_open += 1
        return sequence, self.length - free


class WordEncoder(dict):
    """Token ids of whole texts, put together from those of their words, which it remembers.

    For byte-pair tokenizers that lower-case texts, never join characters across white
    space and drop it, so that a word has the same ids anywhere. Ids are little-endian
    32-bit integers.
    """

    def __init__(self, tokenizer: str) -> None:
        self.definition = tokenizer

    def __reduce__(self):
        return WordEncoder, (self.definition,)

    def encode(self, text: bytes) -> bytes:
        # A-Z are lower-cased here so that fewer words differ; special tokens are told apart by case.
        return b"".join(map(self.__getitem__, (text if b"<" in text else text.lower()).split()))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        if ODD_WORD.search(word):
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        else:
            text = word.decode().lower()
            ids = self.merges.encode_ordinary((text if text.isalpha() else " ".join(self.parts.findall(text))) + " ")
        self[word] = found = array("I", ids).tobytes()
        return found

    @cached_property
    def tokenizer(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark fills the cores
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition)

    @cached_property
    def parts(self):
        """The pattern by which the tokenizer takes words apart."""
        steps = json.loads(self.definition)["pre_tokenizer"]["pretokenizers"]
        return regex.compile(next(step["pattern"]["Regex"] for step in steps if step["type"] == "Split"))

    @cached_property
    def merges(self):
        """The tokenizer's merges for single parts, in an encoder that is much faster on new words.

        It merges the pair with the lowest id first, which is the order of the merges. A
        space, which no part has, stands for the mark at a part's end.
        """
        from tiktoken import Encoding

        # Read from the definition: a worker that meets no odd word never loads the tokenizer itself.
        definition = json.loads(self.definition)
        model, special = definition["model"], {token["id"] for token in definition["added_tokens"]}
        end, letters = model["end_of_word_suffix"], byte_letters()
        ranks = {}
        for token, id in model["vocab"].items():
            if id not in special:
                stem = token.removesuffix(end)
                ranks[bytes(map(letters.get, stem)) + (b" " if stem != token else b"")] = id
        return Encoding("parts", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it is visible, else one from 256 on."""
    visible = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


PIECES = pa.list_(pa.struct([("length", pa.int32()), ("ids", pa.binary())]))


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int = 1, id: str = "doc_id", text: str = "text", length: int = SEQUENCE
) -> DataFrame:
    """The tokens of every document in pieces of at most ``length``.

    ``tokenizer`` is the JSON definition of a word-wise tokenizer. ``end_id`` is
    added to each document, so a null or empty text is one piece of one token.
    Only longer documents are cut; all pieces but the last are full. Returns ``id``,
    ``piece`` (from 0), ``start`` (the document's tokens before it), ``length`` and
    ``ids`` (unsigned 32-bit little-endian integers).
    """
    ship_package(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer))
    end = end_id.to_bytes(4, "little")

    @F.arrow_udf("array<struct<length: int, ids: binary>>")
    def encode(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            ids = encoder.value.encode(text.as_py()) + end
            cuts = (ids[i : i + 4 * length] for i in range(0, len(ids), 4 * length))
            rows.append([{"length": len(cut) // 4, "ids": cut} for cut in cuts])
        return pa.array(rows, PIECES)

    pieces = docs.select(F.col(id), F.posexplode(encode(text_of(text).cast("binary"))).alias("piece", "_piece"))
    start = F.col("piece").cast("long") * length
    return pieces.select(id, "piece", start.alias("start"), F.col("_piece.length").cast("long").alias("length"), F.col("_piece.ids").alias("ids"))


def pack(pieces: DataFrame, length: int = SEQUENCE, most_open: int = OPEN, task_pieces: int = TASK_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``length`` tokens (column ``length``).

    Every piece lies whole in one sequence, and a sequence is filled without gaps
    from offset 0. Every task packs about ``task_pieces`` pieces into sequences of its own,
    where they lie: tokens are written once and not shuffled.
    """
    ship_package(pieces.sparkSession)
    pieces = stored(pieces, "pieces")
    tasks = -(-pieces.count() // task_pieces) or 1

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sequences, task = OpenSequences(length, most_open), TaskContext.get().partitionId() << 32
        for lengths in batches:
            places = [sequences.put(n) for n in lengths.to_pylist()]
            ids, offsets = [task + s for s, _ in places], [o for _, o in places]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(offsets, pa.int64())], ["sequence_id", "offset"])

    # A place depends on the pieces before it, so no filter may be moved ahead of this. A task
    # that runs again reads the same stored rows in the same order.
    packed = pieces.coalesce(tasks).withColumn("_place", place.asNondeterministic()("length"))
    return packed.select(*pieces.columns, "_place.*")
