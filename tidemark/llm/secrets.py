"""Secret scan: credentials by pattern, and unknown ones by how random they look.

Patterns find assigned passwords and tokens, access keys and long hex strings.
Anything else that is long, unbroken and mixes letters with digits is a candidate:
a window slides over it and its Shannon entropy is kept up to date from the
counts of the character that enters and the one that leaves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import text_of

#: Kinds found by pattern: the pattern, the group whose length counts, and its least length.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Kinds found by entropy: the characters of the class, and the bits a character that a window must reach.
CLASSES = {"random_hex": ("0-9A-Fa-f", 3.1), "random_text": ("A-Za-z0-9+/_=-", 3.9)}
WINDOW = 20
#: Long and random-looking but public, such as the sample keys of manuals.
ALLOWED = (r"(?i)example|sample",)
KINDS = (*PATTERNS, *CLASSES)

SPANS = "array<struct<start: int, rank: int, end: int>>"


def _spans(text: Column, pattern: str, kind: str, counts: Callable[[Column, Column], Column], group: int = 0) -> Column:
    """Spans of the matches for which ``counts(match, group)`` holds.

    What lies between the matches and the matches themselves add up to positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"), matches.alias("match"), groups.alias("group"))
    none = F.lit(None).cast(SPANS)

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["match"]), F.lit(0))  # no match follows the last gap
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end")))
        found = F.coalesce(counts(piece["match"], piece["group"]), F.lit(False))
        spans = F.when(found, F.concat(F.coalesce(state["spans"], F.array().cast(SPANS)), span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    found = F.when(text.rlike(pattern), F.aggregate(pieces, first, add, lambda s: s["spans"]))
    return F.coalesce(found, F.array().cast(SPANS))


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` characters in a row; 0 if there are fewer.

    With counts c of the characters in a window of w, it is log2(w) - sum(c log2 c) / w.
    The sum is carried along: a character that enters when c copies are inside adds
    (c+1) log2(c+1) - c log2 c, and one that leaves takes the like away.
    """
    xlogx = lambda c: c * math.log2(c) if c else 0.0
    steps = F.array(*(F.lit(xlogx(c + 1) - xlogx(c)) for c in range(window)))

    def least(state: Column) -> Column:
        full = F.char_length(state["inside"]) == window
        return F.when(full, F.least(state["least"], state["sum"])).otherwise(state["least"])

    def slide(state: Column, entering: Column) -> Column:
        full = F.char_length(state["inside"]) == window
        stay = F.when(full, F.substring(state["inside"], 2, window)).otherwise(state["inside"])
        weight = lambda char: F.element_at(steps, F.char_length(stay) - F.char_length(F.replace(stay, char, F.lit(""))) + 1)
        gone = F.when(full, weight(F.substring(state["inside"], 1, 1))).otherwise(0.0)
        return F.struct(
            F.concat(stay, entering).alias("inside"), (state["sum"] + weight(entering) - gone).alias("sum"), least(state).alias("least")
        )

    first = F.struct(F.lit("").alias("inside"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"))
    lowest = F.aggregate(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), first, slide, least)
    return F.when(F.char_length(value) >= window, math.log2(window) - lowest / window).otherwise(0.0)


def find_secrets(docs: DataFrame, text: str = "text", allowed: Sequence[str] = ALLOWED, into: str = "secrets") -> DataFrame:
    """Add every secret found in ``text`` as an array column of (start, end, kind), by start.

    Positions count characters (code points) from 0, ends excluded. A null text
    has none. Patterns always count; a candidate found by entropy must mix digits
    and letters, match no pattern of ``allowed`` and overlap no other secret.
    """
    body = text_of(text)
    long_enough = lambda least: lambda match, group: F.char_length(group) >= least
    known = F.concat(*(_spans(body, p, kind, long_enough(n), group) for kind, (p, group, n) in PATTERNS.items()))

    def random(least: float) -> Callable[[Column, Column], Column]:
        def counts(match: Column, _: Column) -> Column:
            mixed = match.rlike("[0-9]") & match.rlike("[A-Za-z]")
            for pattern in allowed:
                mixed = mixed & ~match.rlike(pattern)
            return F.when(mixed, peak_entropy(match) >= least)

        return counts

    docs = docs.withColumn(into, known)
    for kind, (characters, least) in CLASSES.items():
        whole = rf"(?<![{characters}])[{characters}]{{{WINDOW},}}+"
        free = lambda span: ~F.exists(F.col(into), lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))
        docs = docs.withColumn(into, F.concat(into, F.filter(_spans(body, whole, kind, random(least)), free)))
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1)
    return docs.withColumn(
        into,
        F.transform(F.array_sort(into), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), name(s).alias("kind"))),
    )
