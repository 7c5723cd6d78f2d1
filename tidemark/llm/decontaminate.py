"""Benchmark decontamination: find test passages in training documents.

The benchmark's word windows go to every executor as a hash set. Each document is
scanned once: rolling hashes of its windows are looked up, and every hit is
verified word by word.
"""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import ship_package, text_of, unused_name

#: Words are runs of digits, letters and anything beyond ASCII, A-Z lower-cased. One byte for one,
#: so positions in the folded text are those of the text.
WORD_BYTES = (string.digits + string.ascii_lowercase).encode() + bytes(range(128, 256))
FOLD = bytes(b if b in WORD_BYTES else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
WINDOW = 10
#: Benchmark text that one scan holds; a larger benchmark takes several scans.
BLOCK_BYTES = 16 << 20
#: Long texts are hashed in pieces of about so many bytes.
PIECE = 1 << 20

BYTE_STEP, WORD_STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
with np.errstate(over="ignore"):
    POWERS = np.cumprod(np.full(64, BYTE_STEP, np.uint64))


def words_of(folded: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of a folded text."""
    inside = np.zeros(len(folded) + 2, np.int8)
    inside[1:-1] = np.frombuffer(folded, np.uint8) != 32
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(folded: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: its bytes, weighted by their place in it (repeating after 64)."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    text, out, first = np.frombuffer(folded, np.uint8), [], 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + PIECE)))
        lo, hi = starts[first], ends[last - 1]
        lengths = ends[first:last] - starts[first:last]
        inside = text[lo:hi] != 32
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        values = (text[lo:hi][inside].astype(np.uint64) + np.uint64(1)) * POWERS[place & 63]
        out.append(np.add.reduceat(values, np.cumsum(lengths) - lengths))
        first = last
    hashes = np.concatenate(out)
    return (hashes ^ (hashes >> np.uint64(29))) * WORD_STEP


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` words in a row."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * WORD_STEP + words[k : k + n]
    return total ^ (total >> np.uint64(31))


class Passages:
    """The windows of benchmark items: sorted hashes to scan with, and where to read their words to verify hits.

    Holds about three times the items' text, and some thirteen times while the index is made.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int) -> None:
        folded = [b" ".join(text.translate(FOLD).split()) + b" " for _, text in items]
        self.ids, self.text, self.window = [item for item, _ in items], b"".join(folded), window
        self.first = np.cumsum([0, *map(len, folded)])[:-1]

    @cached_property
    def index(self) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each window length, by hash: the hashes, where their words begin in the text, and the items' numbers."""
        starts, ends = words_of(self.text)
        words, found = word_hashes(self.text, starts, ends), {}
        first = np.searchsorted(starts, self.first)  # each item's first word
        n_words = np.diff(first, append=len(starts))
        lengths = np.minimum(n_words, self.window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            own = np.flatnonzero(lengths == length)
            n = n_words[own] - length + 1
            item = np.repeat(own, n).astype(np.int32)
            at = np.arange(n.sum()) + np.repeat(first[own] - np.cumsum(n) + n, n)
            hashes = window_hashes(words, length)[at]
            order = np.lexsort((item, hashes))
            hashes, item, at = hashes[order], item[order], at[order]
            # An item that repeats a window needs it once.
            again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (item[1:] == item[:-1])) + 1
            begin, end = starts[at], ends[at + length - 1]
            same = [i for i in again.tolist() if self.text[begin[i] : end[i]] == self.text[begin[i - 1] : end[i - 1]]]
            found[length] = tuple(np.delete(column, same) for column in (hashes, begin.astype(np.int32), item))
        return found

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, hit runs of words (end excluded), and the items found."""
        folded = text.translate(FOLD)
        starts, ends = words_of(folded)
        words, spans, found = word_hashes(folded, starts, ends), [], set()
        for length, (hashes, begin, item) in self.index.items():
            windows = window_hashes(words, length)
            low = np.searchsorted(hashes, windows)
            for i in np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == windows).tolist():
                passage = b" ".join(folded[starts[i] : ends[i + length - 1]].split()) + b" "
                high = np.searchsorted(hashes, windows[i], side="right")
                near = zip(begin[low[i] : high].tolist(), item[low[i] : high].tolist(), strict=True)
                if owners := {self.ids[own] for at, own in near if self.text.startswith(passage, at)}:
                    found |= owners
                    spans.append((i, i + length))
        return len(starts), merged(spans), found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
LEAKS = "struct<n_words: long, spans: array<struct<start: int, end: int>>, items: array<string>>"


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, into: str = "leaks") -> DataFrame:
    """Add to every row what its text shares with the benchmark, as a struct column.

    ``benchmark`` has ``item_id`` and ``text``. An item is found when any ``window``
    words in a row of it occur in the text, or all its words if it has fewer. The
    struct holds ``n_words``, ``spans`` (runs of words inside any occurrence, ends
    excluded) and ``items`` (ids as text, sorted). A null or empty text has no
    words, an item without words is never found, and a null item id reads as empty.
    """
    ship_package(docs.sparkSession)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    items = benchmark.select(text_of(F.col("item_id").cast("string")).alias("item"), text_of("text").cast("binary").alias("text"))
    docs = docs.withColumn(into, F.lit(None).cast(LEAKS))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()  # of a bounded size
        passages = docs.sparkSession.sparkContext.broadcast(Passages([(r["item"], bytes(r["text"])) for r in part], window))

        docs = docs.withColumn(into, _scanner(passages)(text_of(text).cast("binary"), F.col(into)))
    return docs


def _scanner(passages: Broadcast):
    """Scans texts for passages, and adds what is found to what earlier scans found."""

    @F.arrow_udf(LEAKS)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for text, earlier in zip(texts, before.to_pylist(), strict=True):
            n, spans, found = passages.value.scan(text.as_py())
            if earlier:
                spans = merged(spans + [(s["start"], s["end"]) for s in earlier["spans"]])
                found |= set(earlier["items"])
            rows.append((n, [{"start": a, "end": b} for a, b in spans], sorted(found)))
        n, spans, found = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(spans, SPANS), pa.array(found, pa.list_(pa.string()))], ["n_words", "spans", "items"]
        )

    return scan


def cut_leaks(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the given runs of words, and without what stands between the words of a run."""
    starts, ends = words_of(text.translate(FOLD))
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : starts[first]])
        at = ends[last - 1]
    return b"".join([*kept, text[at:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, remove: str = "documents") -> DataFrame:
    """``docs`` without what it shares with the benchmark; all columns stay as they are.

    ``remove`` is ``documents`` (every document with a hit goes) or ``spans`` (the
    hit words go, all documents stay).
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    leaks = unused_name(docs, "leaks")
    found = find_leaks(docs, benchmark, text, window, into=leaks)
    hit = F.size(f"{leaks}.spans") > 0
    if remove == "documents":
        return found.where(~hit).drop(leaks)

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        runs = ([(s["start"], s["end"]) for s in row] for row in spans.to_pylist())
        return pa.array([cut_leaks(t, r).decode() for t, r in zip(texts.to_pylist(), runs, strict=True)], pa.string())

    return found.withColumn(text, F.when(hit, cut(text_of(text).cast("binary"), F.col(f"{leaks}.spans"))).otherwise(F.col(text))).drop(leaks)
