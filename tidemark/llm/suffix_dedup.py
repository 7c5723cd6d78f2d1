"""Remove long passages that occur more than once, by sorting suffixes.

A passage is a string of ``length`` bytes. Sorting the suffixes of a whole corpus
would move every text hundreds of times over, so only some suffixes are sorted:
those that begin at an anchor. The anchor of a window is the place in it where a
short gram has the least hash, so equal windows have equal anchors, and neighbouring
windows mostly share one. A run of windows with one anchor is a *snippet*.

Snippets whose gram occurs once are set aside. The others are sorted by what follows
the anchor and by what precedes it, deep-shallow: multikey quicksort orders them
by their first bytes, and blind tries order the groups that still agree there. Common
prefixes in both orders tell which windows are equal.

A common passage puts very many snippets on one gram. These are cut into shorter ones
with longer grams, until every group is small enough to be sorted in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import ship_package, stored, text_of

LENGTH, GRAM = 400, 100
#: Bytes that multikey quicksort looks at before blind tries take over.
SHALLOW = 32
#: Windows of a long text that are hashed at a time.
PIECE = 1 << 18
#: More distinct snippets with one gram are not sorted in one task, but cut finer first.
MOST_SNIPPETS = 250
#: Into how many pieces a snippet is cut then, at most.
FINER = 8

BASE = 0x9E3779B97F4A7C15
PLACE = np.uint64((1 << 30) - 1)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    n = PIECE + 4 * 4096
    power = lambda b: np.cumprod(np.array([1] + [b] * n, np.uint64), dtype=np.uint64)
    return power(BASE), power(pow(BASE, -1, 1 << 64))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Hashes:
    """Hashes of any part of a text, from one running sum."""

    def __init__(self, text: np.ndarray) -> None:
        self.power, self.inverse = _powers()
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * self.power[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def of_all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row, from running minima of blocks."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def snippets(text: bytes, length: int = LENGTH, gram: int = GRAM) -> np.ndarray:
    """The snippets of a text as columns: start, size, anchor (in the snippet), gram hash, snippet hash."""
    whole, found = np.frombuffer(text, np.uint8), []
    for at in range(0, len(text) - length + 1, PIECE):
        part = whole[at : at + PIECE + length - 1]
        hashes = Hashes(part)
        grams = hashes.of_all(gram)
        # Of equal hashes, the first place counts: it stands in the low bits.
        ranked = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        anchors = (least_in_windows(ranked, length - gram + 1) & PLACE).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
        end = np.concatenate([first[1:], [len(anchors)]]) + length - 1
        anchor = anchors[first]
        found.append(np.stack([first + at, end - first, anchor - first, grams[anchor].view(np.int64), hashes.of(first, end).view(np.int64)]))
    return np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)


def cut_finer(text: bytes, anchor: int, width: int, length: int = LENGTH) -> np.ndarray:
    """The windows of one snippet as smaller snippets, in the columns of ``snippets``.

    Equal windows have equally many bytes before the anchor. By that number they are
    dealt, ``width`` to a piece. What all windows of a piece share is its gram, and its
    anchor is where that begins.
    """
    least, most = anchor - (len(text) - length), anchor
    low = np.arange(least // width, most // width + 1) * width
    start, end = anchor - np.minimum(low + width - 1, most), anchor - np.maximum(low, least) + length
    hashes, shared = Hashes(np.frombuffer(text, np.uint8)), anchor - low
    grams = hashes.of(shared, shared + length - width + 1)
    return np.stack([start, end - start, shared - start, grams.view(np.int64), hashes.of(start, end).view(np.int64)])


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def multikey_quicksort(strings: list[bytes], items: list[int], depth: int, shallow: int) -> Iterator[list[int]]:
    """``items`` in groups that agree in the first ``shallow`` bytes, the groups in order. Eight bytes are one key."""
    todo = [(items, depth)]
    while todo:
        items, depth = todo.pop()
        if len(items) == 1 or depth >= shallow:
            yield items
            continue
        key = lambda i: strings[i][depth : depth + 8]
        pivot = key(items[len(items) // 2])
        less, same, more = [], [], []
        for i in items:
            k = key(i)
            (same if k == pivot else less if k < pivot else more).append(i)
        # A key cut short by the end of its string has no more to compare.
        todo += [(part, d) for part, d in ((more, depth), (same, depth + 8 if len(pivot) == 8 else shallow), (less, depth)) if part]


def blind_trie_order(strings: list[bytes], items: list[int]) -> tuple[list[int], list[int]]:
    """``items`` in order, and the common prefix of each with the one before it (0 for the first).

    Inner nodes keep only a depth and the bytes that branch there. A new string is
    led down by those, compared once with the string it arrives at, and inserted
    where the two part.
    """
    root: list | int = items[0]  # an inner node is [depth, {byte: child}], a leaf an item
    same: dict[int, list[int]] = {}
    at = lambda i, depth: strings[i][depth] if depth < len(strings[i]) else -1
    for item in items[1:]:
        node = root
        while isinstance(node, list):
            node = node[1].get(at(item, node[0])) if at(item, node[0]) in node[1] else next(iter(node[1].values()))
        shared = common_prefix(strings[item], strings[node])
        if shared == len(strings[item]) == len(strings[node]):
            same.setdefault(node, []).append(item)
            continue
        above, node = None, root
        while isinstance(node, list) and node[0] < shared:
            above, node = node, node[1][at(item, node[0])]
        if isinstance(node, list) and node[0] == shared:
            node[1][at(item, shared)] = item
            continue
        below = node
        while isinstance(below, list):
            below = next(iter(below[1].values()))
        branch = [shared, {at(below, shared): node, at(item, shared): item}]
        if above is None:
            root = branch
        else:
            above[1][at(item, above[0])] = branch
    order, prefixes, todo = [], [], [(root, 0)]
    while todo:
        node, before = todo.pop()
        if isinstance(node, list):
            children = [node[1][b] for b in sorted(node[1])]
            todo += [(child, node[0]) for child in children[:0:-1]] + [(children[0], before)]
        else:
            copies = same.get(node, [])
            order += [node, *copies]
            prefixes += [before] + [len(strings[node])] * len(copies)
    return order, prefixes


def sorted_suffixes(strings: list[bytes], shallow: int = SHALLOW) -> tuple[list[int], list[int]]:
    """Deep-shallow sort: the order of ``strings``, and the common prefix of each with the one before it."""
    order, prefixes = [], []
    for group in multikey_quicksort(strings, list(range(len(strings))), 0, shallow):
        own, common = blind_trie_order(strings, group)
        if order:
            common[0] = common_prefix(strings[order[-1]], strings[own[0]])
        order += own
        prefixes += common
    return order, prefixes


def equal_windows(after: tuple[list[int], list[int]], before: tuple[list[int], list[int]], length: int) -> list[list[tuple[int, int]]]:
    """For each snippet of a group: which windows another one has too, as (least, most) bytes before the anchor.

    Windows with o bytes before the anchor are equal if the snippets agree in o bytes
    before it and in ``length`` - o from it on. Who agrees changes only where o passes a common prefix.
    """
    n = len(after[0])
    if n == 2:
        least, most = max(length - after[1][1], 0), before[1][1]
        return [[(least, most)] if least <= most else []] * 2
    found: list[list[tuple[int, int]]] = [[] for _ in range(n)]
    cuts = sorted({0, length + 1} | {max(length - p, 0) for p in after[1][1:]} | {p + 1 for p in before[1][1:]})

    def classes(order: list[int], prefixes: list[int], needed: int) -> np.ndarray:
        own = np.empty(n, np.int64)
        own[order] = np.cumsum(np.array(prefixes) < needed)
        return own

    for low, high in zip(cuts, cuts[1:], strict=False):
        if low > length:
            break
        both = classes(*after, length - low) * (n + 1) + classes(*before, low)
        _, which, counts = np.unique(both, return_inverse=True, return_counts=True)
        for i in np.flatnonzero(counts[which] > 1).tolist():
            found[i].append((low, high - 1))
    return found


def repeated_parts(
    texts: list[bytes], anchors: list[int], copies: list[int], length: int, gram: int
) -> list[list[tuple[int, int]]]:
    """For each of some distinct snippets: the parts (start, end) made of windows that occur elsewhere.

    ``copies`` says how often a snippet occurs. All snippets that share a gram must be here.
    """
    order, common = sorted_suffixes([t[a:] for t, a in zip(texts, anchors, strict=True)])
    parts: list[list[tuple[int, int]]] = [[] for _ in texts]
    borders = [i for i, c in enumerate(common) if c < gram]
    for first, last in zip(borders, [*borders[1:], len(order)], strict=True):
        group = order[first:last]
        if len(group) > 1:
            before = sorted_suffixes([texts[i][: anchors[i]][::-1] for i in group])
            windows = equal_windows((list(range(len(group))), common[first:last]), before, length)
            for i, own in zip(group, windows, strict=True):
                parts[i] = [(anchors[i] - most, anchors[i] - least + length) for least, most in own]
    return [[(0, len(t))] if n > 1 else own for t, n, own in zip(texts, copies, parts, strict=True)]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


KEY = ["_key", "_key2"]
PARTS = "array<struct<start: int, end: int>>"
SNIPPETS = "array<struct<start: int, size: int, anchor: int, gram: long, snippet: long>>"


def _whole_groups(batches: Iterator[pd.DataFrame], by: str) -> Iterator[pd.DataFrame]:
    """The rows of sorted batches, cut only between different values of ``by``."""
    rest = None
    for rows in batches:
        if rest is not None:
            rows = pd.concat([rest, rows])
        if len(rows):
            last = rows[by] == rows[by].iloc[-1]
            rest = rows[last]
            if not last.all():
                yield rows[~last]
    if rest is not None:
        yield rest


def _compare(snippets: DataFrame, length: int, gram: int) -> DataFrame:
    """Repeated parts of snippets, each gram's in one task."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches, "gram"):
            rows = rows.drop_duplicates(["gram", "snippet"])  # equal rows of a table bring theirs several times
            parts = repeated_parts(rows["text"].tolist(), rows["anchor"].tolist(), rows["copies"].tolist(), length, gram)
            found = rows[["gram", "snippet"]].assign(parts=[[{"start": a, "end": b} for a, b in own] for own in parts])
            yield found[found["parts"].str.len() > 0]

    dealt = snippets.repartition("gram").sortWithinPartitions("gram", "snippet")
    return dealt.mapInPandas(compare, f"gram long, snippet long, parts {PARTS}")


def _as_rows(found: list[np.ndarray]) -> pa.Array:
    """The snippets of several texts, as arrays of structs."""
    columns = np.concatenate([*found, np.zeros((5, 0), np.int64)], axis=1)
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
    rows = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["start", "size", "anchor", "gram", "snippet"])
    return pa.ListArray.from_arrays(np.cumsum([0, *(f.shape[1] for f in found)], dtype=np.int32), rows)


def find_repeats(texts: DataFrame, length: int = LENGTH, gram: int = GRAM, most_snippets: int = MOST_SNIPPETS) -> DataFrame:
    """``texts`` (two key columns and a binary ``text``) that have repeated passages, with their ``parts``."""
    ship_package(texts.sparkSession)

    @F.arrow_udf(SNIPPETS)
    def cut(texts: pa.Array) -> pa.Array:
        return _as_rows([snippets(t.as_py(), length, gram) for t in texts])

    every = texts.select(*KEY, F.lit(1).cast("long").alias("copies"), F.inline(cut("text")))
    return _repeats_among(every, texts, length - gram + 1, length, gram, most_snippets)


def _repeats_among(every: DataFrame, texts: DataFrame, width: int, length: int, gram: int, most_snippets: int) -> DataFrame:
    """The same from all snippets of ``texts``, which have ``width`` windows at most."""
    repeated = stored(every.groupBy("gram").agg(F.sum("copies").alias("n")).where("n > 1").select("gram"), "repeated-grams")
    every = stored(every.join(repeated, "gram"), "snippets")
    # Copies of a snippet are compared as one.
    distinct = every.groupBy("gram", "snippet").agg(F.sum("copies").alias("copies"), F.min(F.struct(*KEY, "start", "size", "anchor")).alias("at"))
    distinct = stored(distinct.select("gram", "snippet", "copies", "at.*"), "distinct-snippets")
    crowded = distinct.groupBy("gram").count().where(F.col("count") > most_snippets).select("gram", F.lit(True).alias("crowded"))
    crowded = stored(crowded, "crowded-grams")  # as a table, so that Spark can split the join at a hot gram
    own = F.substring("text", F.col("start") + 1, F.col("size")).alias("text")
    compared = texts.join(distinct.join(crowded, "gram", "left"), KEY).select("gram", "snippet", "copies", "anchor", own, "crowded")
    compared = stored(compared, "snippet-texts")
    parts = _compare(compared.where("crowded is null"), length, gram)
    if not crowded.isEmpty():
        parts = parts.union(_compare_finer(compared.where("crowded"), -(-width // FINER), length, gram, most_snippets))
    parts = every.join(stored(parts, "repeated-parts"), ["gram", "snippet"]).select(*KEY, "start", F.explode("parts").alias("part"))
    span = F.struct((F.col("start") + F.col("part.start")).alias("start"), (F.col("start") + F.col("part.end")).alias("end"))
    return parts.groupBy(*KEY).agg(F.collect_list(span).alias("parts"))


def _compare_finer(snippets: DataFrame, width: int, length: int, gram: int, most_snippets: int) -> DataFrame:
    """Repeated parts of snippets whose grams have too many for one task: cut into pieces of ``width`` windows.

    Pieces of one window are equal or have different grams, so that this comes to an end.
    """

    @F.arrow_udf(SNIPPETS)
    def cut(texts: pa.Array, anchors: pa.Array) -> pa.Array:
        return _as_rows([cut_finer(t.as_py(), a.as_py(), width, length) for t, a in zip(texts, anchors, strict=True)])

    texts = snippets.withColumnsRenamed({"gram": KEY[0], "snippet": KEY[1]})
    every = texts.select(*KEY, "copies", F.inline(cut("text", "anchor")))
    found = _repeats_among(every, texts.select(*KEY, "text"), width, length, gram, most_snippets)
    return found.withColumnsRenamed({KEY[0]: "gram", KEY[1]: "snippet"})


def cut_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH, gram: int = GRAM, into: str = "unique", **limits) -> DataFrame:
    """Add what is left of every ``text`` without its repeated passages, as a struct column.

    Removed is every byte in a string of ``length`` bytes (UTF-8) that also starts anywhere
    else, in the same text or another. All occurrences go, judged on the texts as they
    came. The struct holds ``text`` (binary, as a cut may split a character), ``n_bytes``,
    ``n_removed`` and ``n_spans``. A null text counts as empty; shorter texts stay whole.
    All other columns stay as they are; one named ``into`` is replaced.
    """
    body = text_of(text)
    key = F.xxhash64(*(F.col(f"`{c}`") for c, kind in docs.dtypes if not kind.startswith(("map", "variant", "void"))))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != into.lower())).alias("_doc")
    keyed = docs.select(row, key.alias("_key"), F.xxhash64(F.lit("text"), body).alias("_key2"), body.cast("binary").alias("_body"))
    repeats = stored(find_repeats(keyed.select(*KEY, F.col("_body").alias("text")), length, gram, **limits), "repeats")

    @F.arrow_udf("struct<text: binary, n_bytes: long, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, parts: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, parts, strict=True):
            text = kept = text.as_py()
            spans = merged([(p["start"], p["end"]) for p in own.as_py() or ()])
            if spans:
                kept = b"".join(text[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(text)], strict=True))
            rows.append((kept, len(text), len(text) - len(kept), len(spans)))
        columns = zip(*rows, strict=True) if rows else ((),) * 4
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["text", "n_bytes", "n_removed", "n_spans"])

    return keyed.join(repeats, KEY, "left").select("_doc.*", cut("_body", "parts").alias(into))
