"""Exact deduplication in two passes over the texts, with a Bloom filter between them.

The first pass counts, for every text, two bits of a filter sized by their number; bits
that two or more texts set make up the filter. The second pass looks each text up:
a text with a bit missing has no copy and goes straight through. Only the rest
is shuffled, compared by SHA-256 and resolved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import lower_ascii, stored, text_of

#: Bits in one row of the filter table, as ``bitmap_construct_agg`` makes them.
ROW_BITS = 32768
#: With so many bits for each text, about 2 % of the texts without a copy are shuffled too.
TEXT_BITS = 16
#: The filter is broadcast in slices of at most 128 MB, and has at most 8 of them: room for half a
#: billion texts. With more, more rows without a copy are shuffled, and the result stays the same.
SLICE_BITS, LEAST_BITS, MOST_BITS = 1 << 30, 1 << 24, 1 << 33


def filter_size(texts: int) -> int:
    """Bits of the filter for so many texts: a power of two."""
    return min(MOST_BITS, max(LEAST_BITS, 1 << (texts * TEXT_BITS).bit_length()))


def _lookup(text: Column, filter_bits: int) -> list[Column]:
    """Where a text's bits are: the filter row, and two places in it.

    Hashes the text in lower case: equal texts are equal in it too.
    """
    h = F.xxhash64(F.lower(text))
    rows = filter_bits // ROW_BITS
    return [
        F.pmod(h, F.lit(rows)).alias("_row"),
        F.pmod(F.shiftrightunsigned(h, 24), F.lit(ROW_BITS)).cast("int").alias("_bit1"),
        F.pmod(F.shiftrightunsigned(h, 44), F.lit(ROW_BITS)).cast("int").alias("_bit2"),
    ]


def _is_set(bitmap: str, bit: str) -> Column:
    return F.expr(
        f"(shiftright(cast(conv(hex(substring({bitmap}, {bit} div 8 + 1, 1)), 16, 10) as int), {bit} % 8) & 1) = 1"
    )


def repeat_filter(docs: DataFrame, text: str, filter_bits: int) -> DataFrame:
    """First pass: the filter as rows of ``_row`` and ``_bitmap``; at most ``filter_bits`` / 8 bytes."""
    places = docs.select(*_lookup(text_of(text), filter_bits))
    return (
        places.select("_row", F.explode(F.array("_bit1", "_bit2")).alias("_bit"), (F.col("_bit1") == F.col("_bit2")).alias("_same"))
        .groupBy("_row", "_bit")
        .agg(F.sum(F.when(F.col("_same"), 0.5).otherwise(1.0)).alias("_n"))  # a text that sets one bit twice counts once
        .where("_n > 1")
        .groupBy("_row")
        .agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    )


def split_repeats(
    docs: DataFrame, text: str = "text", filter_bits: int | None = None, slice_bits: int = SLICE_BITS
) -> tuple[DataFrame, DataFrame]:
    """Second pass: (rows whose text surely has no copy, rows whose text may have one)."""
    filter_bits = filter_bits or filter_size(docs.count())
    bits = stored(repeat_filter(docs, text, filter_bits), "repeat-filter")
    looked_up = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"), *_lookup(text_of(text), filter_bits))
    slices = -(-filter_bits // slice_bits)
    found = looked_up
    for k in range(slices):  # each of a bounded size
        part = bits.where(F.pmod("_row", F.lit(slices)) == k).withColumnRenamed("_bitmap", f"_bitmap{k}")
        found = found.join(F.broadcast(part), "_row", "left")
    found = found.withColumn("_bitmap", F.coalesce(*(f"_bitmap{k}" for k in range(slices)), F.lit(None)))
    may_repeat = F.coalesce(_is_set("_bitmap", "_bit1") & _is_set("_bitmap", "_bit2"), F.lit(False))
    return found.where(~may_repeat).select("_doc.*"), found.where(may_repeat).select("_doc.*")


def digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased, in hex. Texts are equal when it is."""
    return F.sha2(lower_ascii(text).cast("binary"), 256)


def mark_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", filter_bits: int | None = None) -> DataFrame:
    """For every row: which document of its group of equal texts stays.

    Texts are equal when they are after lower-casing A-Z; null counts as empty. Of
    equal texts the largest id stays. Returns ``id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``, one row for each input row. Rows equal in text and
    id are marked alike; a null id stays only if its whole group has none.
    """
    rows = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    single, repeats = split_repeats(rows, "_text", filter_bits)
    single = single.select(F.col("_id").alias(id), F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), digest(text_of("_text")).alias("text_sha256"))
    repeats = stored(repeats.select("_id", digest(text_of("_text")).alias("text_sha256")), "repeats")
    # Read from a table, groups and rows meet in a join of which Spark can split a hot group.
    groups = stored(repeats.groupBy("text_sha256").agg(F.max("_id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
    resolved = repeats.join(groups, "text_sha256").select(
        F.col("_id").alias(id), "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
    return single.unionByName(resolved)


def drop_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", filter_bits: int | None = None) -> DataFrame:
    """``docs`` with one row of each group of equal texts: that with the largest id.

    All columns stay as they are. Of rows equal in text and id, any one stays.
    """
    single, repeats = split_repeats(docs, text, filter_bits)
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    # Each task first reduces its own copies to one, so a hot group is small when it meets.
    best = repeats.groupBy(digest(text_of(text)).alias("_digest")).agg(F.max_by(row, F.struct(F.col(id))).alias("_doc"))
    return single.unionByName(best.select("_doc.*"))
