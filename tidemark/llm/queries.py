"""The text operators as jobs over a folder of tables.

Each job takes a Spark session and the folder that holds ``documents``, ``pages``,
``benchmark`` and ``labels`` as ``<name>.parquet``, runs one operator over a whole
table, and returns one row for each of its rows with short digests of the outcome.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, exact_dedup, language, licenses, packing, reputation, resampling, secrets, sharding, simhash, suffix_dedup, warc
from tidemark.llm.common import hexdigits
from tidemark.session import new_run_id, shared_root
from tidemark.sources.tables import read_table

URL_RULES = (
    reputation.Rule("allow", "org", "/"),
    reputation.Rule("block", "example.org", "/es/"),
    reputation.Rule("block", "example.org", "/en/1"),
    reputation.Rule("allow", "com", "/fr/"),
    reputation.Rule("block", "com", "/de/"),
)
SHARDS = 24
#: The tokenizer's file in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


def tokenizer_definition(folder: str | None = None) -> str:
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text(encoding="utf-8")


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled pages: the last number in a page's path is the document made from it."""
    document = F.regexp_extract(reputation.path_of(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    made = pages.select("url", document.try_cast("long").alias("doc_id"))
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    return made.join(labels.select("doc_id", bad), "doc_id").select("url", "bad")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url: by rule, else by the reputation of its host."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    outcomes = page_outcomes(pages, read_table(spark, folder, "labels"))
    judged = reputation.judge_urls(pages, outcomes, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_at_least")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 24 shards of near equal bytes, equal texts together."""
    sharded = sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark, in runs of ten words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id", "leaks.*")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps without passages of 400 bytes that occur more than once."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return suffix_dedup.cut_repeats(docs).select(
        "doc_id", "unique.n_bytes", "unique.n_removed", "unique.n_spans", F.sha2("unique.text", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents in training sequences of 4,096."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, tokenizer_definition())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.mark_copies(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a web archive, and return what its index says after reading it back."""
    archive = f"{shared_root(spark)}/archive-{new_run_id()}"
    warc.write_archive(read_table(spark, folder, "pages"), archive)
    return warc.captures(warc.build_index(spark, archive)).select(
        F.col("page").cast("long").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"),
        "url",
        "file",
        "offset",
        "length",
    )


def held_out(id: str = "doc_id") -> Column:
    """A quarter of the documents, by a hash of their id; nothing is learned from them."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(~held_out()))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out().alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score", "language.rejected"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, tokens, keys and other secrets."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.PATTERNS))
    return found.select(
        "doc_id", *map(count, secrets.PATTERNS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and its group of near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", hexdigits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def corpus_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a twentieth of the documents, by how much they are like the benchmark's texts."""
    drawn = resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document names or quotes a licence, and which."""
    found = licenses.find_licenses(read_table(spark, folder, "documents"))
    named = F.filter("licenses", lambda s: (s["size"] <= 3) & s["label"].isin("mit", "apache", "gpl"))
    labels = lambda spans: F.array_join(F.sort_array(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda s: s["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(named, lambda s: s["start"])).cast("long").alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda s: s["score"])), F.lit(0.0)).alias("score"),
        "licenses",
    )
