"""Web archives: WARC files of pages, and a two-level index of their captures.

Captures are keyed by url with the host reversed (``com,example,www)/path``), so a
site's pages are neighbours. The sorted index lines are compressed in blocks. A
sparse directory of its own keeps the first key and the file of each block: a lookup
searches the directory, reads one block, searches in it, and reads the one record from its file.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import ship_package, stored, text_of

RECORD_END = "\r\n\r\n"
CAPTURED = "2024-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A page's id is part of its record's.
PAGE = "urn:page:"
#: What would break a header or an index line.
ESCAPES = {"\r": "%0D", "\n": "%0A", "\t": "%09", " ": "%20"}
#: Archive files hold about so many bytes, as a reader holds a file in memory.
FILE_BYTES = 32 << 20
#: Index lines in a compressed block.
BLOCK = 3000
#: A Parquet row group for each block, so that a reader can fetch one block alone.
GROUP_A_BLOCK = {"parquet.block.row.count.limit": "1"}


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base32, upper case: five hex digits are four base32 digits."""
    digits = F.sha1(payload)
    quads = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def records(pages: DataFrame, id: str, url: str, html: str, least_bytes: int, captured: str) -> DataFrame:
    """Every page as the text of a WARC record, without the blank lines that end it."""
    rows = pages.select(
        F.col(id).alias("_id"), F.col(url).alias("_url"), text_of(html).alias("_html"), base32_sha1(text_of(html).cast("binary")).alias("_digest")
    )
    copies = rows.where(F.octet_length("_html") >= least_bytes).groupBy("_digest").agg(F.max("_id").alias("_first"), F.count("*").alias("_n"))
    # Only payloads that repeat; as a table, so that Spark knows its size and can split a hot one.
    copies = stored(copies.where("_n > 1").select("_digest", "_first"), "repeated-payloads")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    safe = F.col("_url")
    for raw, written in ESCAPES.items():
        safe = F.replace(safe, F.lit(raw), F.lit(written))
    revisit = F.coalesce(F.col("_id") != F.col("_first"), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.octet_length("_html").cast("string")),
        F.lit("\r\n"),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("_html")))
    name = F.coalesce(F.col("_id").cast("string"), F.lit(""))
    return rows.join(copies, "_digest", "left").select(
        F.concat(
            F.lit("WARC/1.1\r\n"),
            line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            line("WARC-Record-ID", F.concat(F.lit(f"<{PAGE}"), name, F.lit(">"))),
            line("WARC-Date", F.lit(captured)),
            F.coalesce(line("WARC-Target-URI", safe), F.lit("")),
            line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_digest"))),
            F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit(f"<{PAGE}"), F.col("_first").cast("string"), F.lit(">"))), line("WARC-Profile", F.lit(REVISIT)))).otherwise(""),
            F.lit("Content-Type: application/http; msgtype=response\r\n"),
            line("Content-Length", F.octet_length(block).cast("string")),
            F.lit("\r\n"),
            block,
        ).alias("value")
    )


def write_archive(
    pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0, captured: str = CAPTURED
) -> None:
    """Write a record for every page into WARC files below ``folder``/warc.

    Of pages with equal html (UTF-8; null: empty) of at least ``least_bytes``, that with
    the largest id is a ``response``; the others are ``revisit`` records that refer to it and
    hold no payload. Every other page is a ``response``.
    """
    bytes_a_page = pages.agg(F.avg(F.octet_length(text_of(html)))).first()[0] or 0
    lines = records(pages, id, url, html, least_bytes, captured)
    # Each record ends with two line breaks, as the text writer ends its rows.
    writer = lines.write.option("lineSep", RECORD_END).option("maxRecordsPerFile", int(FILE_BYTES // (bytes_a_page + 500)) + 1)
    writer.text(f"{folder}/warc")


def parse(archive: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, header fields (names in lower case) and block of each record."""
    at = 0
    while at < len(archive):
        head = archive.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in archive[at:head].decode().split("\r\n")[1:] if line)
        fields = {k.lower(): v for k, v in fields.items()}
        end = head + int(fields["content-length"])
        if archive[end : end + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at {at} does not end where its length says")
        yield at, end + 4 - at, fields, archive[head:end]
        at = end + 4


def capture(file: str, at: int, length: int, fields: dict[str, str], block: bytes) -> dict:
    """What the index keeps of a record. A payload that is there must match its digest."""
    head, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged payload in {file} at {at}")
    page = lambda name: fields.get(name, "").strip("<>").removeprefix(PAGE) or None
    return {
        "url": fields.get("warc-target-uri"), "page": page("warc-record-id"), "type": fields["warc-type"], "refers_to": page("warc-refers-to"),
        "digest": digest, "bytes": size, "file": file, "offset": at, "length": length,
    }


def url_key(url: str | None) -> str:
    """The url with its host reversed; empty for none."""
    if not url:
        return ""
    for raw, written in ESCAPES.items():
        url = url.replace(raw, written)
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.netloc.rpartition("@")[2]).lower().split(".")))
    except ValueError:  # such as a bracket without its partner
        return url
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def build_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive in ``folder`` back, and write its index to ``folder``/index.

    One row is a compressed block of up to ``BLOCK`` sorted lines with its first key.
    ``folder``/directory lists the first key and file of every block, in order of the keys.
    Returns the stored index.
    """

    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                found = [capture(path.as_py(), *record) for record in parse(content.as_py())]
                rows = [(url_key(c["url"]), json.dumps(c)) for c in found]
                yield pa.RecordBatch.from_pydict({"key": [k for k, _ in rows], "line": [c for _, c in rows]}, pa.schema({"key": pa.string(), "line": pa.string()}))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), BLOCK):
                part = batch.slice(i, BLOCK)
                keys, lines = part["key"].to_pylist(), part["line"].to_pylist()
                block = zlib.compress("\n".join(f"{k}\t{c}" for k, c in zip(keys, lines, strict=True)).encode())
                yield pa.RecordBatch.from_pydict({"first_key": [keys[0]], "last_key": [keys[-1]], "block": [block]})

    files = spark.read.format("binaryFile").load(f"{folder}/warc").select("path", "content")
    captures = stored(files.mapInArrow(read, "key string, line string"), "captures")
    ordered = captures.repartitionByRange("key", "line").sortWithinPartitions("key", "line")
    ordered.mapInArrow(compress, "first_key string, last_key string, block binary").write.options(**GROUP_A_BLOCK).parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    index.select("first_key", "last_key", F.col("_metadata.file_name").alias("file")).sort("first_key", "last_key").write.parquet(f"{folder}/directory")
    return index


def captures(index: DataFrame) -> DataFrame:
    """Every capture of an index: ``url``, ``page``, ``type``, ``refers_to``, ``digest``, ``bytes``, ``file``, ``offset``, ``length``."""
    ship_package(index.sparkSession)

    @F.arrow_udf("array<string>")
    def lines(blocks: pa.Array) -> pa.Array:
        split = lambda b: [line.split("\t", 1)[1] for line in zlib.decompress(b).decode().split("\n")]
        return pa.array([split(b) for b in blocks.to_pylist()], pa.list_(pa.string()))

    kinds = "url string, page string, type string, refers_to string, digest string, bytes long, file string, offset long, length long"
    return index.select(F.explode(lines("block")).alias("line")).select(F.from_json("line", kinds).alias("capture")).select("capture.*")


class Archive:
    """Look urls up in an archive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        # A row for thousands of captures: small enough to hold.
        rows = spark.read.parquet(f"{folder}/directory").select("first_key", "last_key", "file").collect()
        self.directory = sorted(map(tuple, rows))
        self.first_keys = [first for first, _, _ in self.directory]

    def blocks_with(self, key: str) -> list[tuple[str, str, str]]:
        """First key, last key and file of the blocks that can hold ``key``: one, or several if it has very many captures."""
        # The last block that begins before the key may end with it.
        start = max(bisect_left(self.first_keys, key) - 1, 0)
        return [block for block in self.directory[start : bisect_right(self.first_keys, key)] if block[1] >= key]

    def find(self, url: str) -> list[dict]:
        """All captures of ``url``."""
        key = url_key(url)
        places = self.blocks_with(key)
        if not places:
            return []
        files = sorted({f"{self.folder}/index/{file}" for _, _, file in places})
        # By the first keys' statistics, Parquet reads the row groups of these blocks only.
        first, last = places[0][0], places[-1][0]
        blocks = self.spark.read.schema("first_key string, last_key string, block binary").parquet(*files)
        blocks = blocks.where(F.col("first_key").between(first, last) & (F.col("last_key") >= key))
        found = []
        for row in blocks.toLocalIterator():
            lines = zlib.decompress(row["block"]).decode().split("\n")
            at = bisect_right(lines, key + "\t") if lines else 0
            while at < len(lines) and lines[at].startswith(key + "\t"):
                found.append(json.loads(lines[at].split("\t", 1)[1]))
                at += 1
        return found

    def read(self, capture: dict) -> tuple[dict[str, str], bytes]:
        """Header fields and payload of one capture; only its bytes are read."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(capture["file"])
        stream = hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration()).open(hadoop)
        try:
            stream.seek(capture["offset"])
            record = bytes(self.spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream, capture["length"]))
        finally:
            stream.close()
        _, _, fields, block = next(parse(record))
        return fields, block.partition(b"\r\n\r\n")[2]
