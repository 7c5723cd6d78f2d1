"""An exact round trip through an archive, and lookups in it."""

import base64
import glob
import hashlib
from collections import defaultdict

import pyarrow.parquet as pq

from tidemark.llm import warc
from tidemark.session import new_run_id, shared_root

PAGES = [
    (1, "http://www.example.com/a?b=1", "<p>one</p>"), (2, "https://example.com/", "<p>one</p>"), (3, None, None), (4, "", ""), (5, "no url\r\n\t", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (6, "http://[bad/", "é" * 5000), (7, "http://www.example.com/a?b=1", "later"), (7, "http://www.example.com/a?b=1", "later"), (None, "http://b.org/x y", "<p>one</p>"), (8, "http://b.org", "x" * 300_000),
]


def test_round_trip(spark):
    for least in (0, 8):
        folder = f"{shared_root(spark)}/archive-{new_run_id()}"
        warc.write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3), folder, least_bytes=least)
        found = warc.captures(warc.build_index(spark, folder)).collect()
        same = defaultdict(list)
        for i, _, html in PAGES:
            same[html or ""].append(i)
        expected = []
        for i, _, html in PAGES:
            body = (html or "").encode()
            first = max((x for x in same[html or ""] if x is not None), default=None)
            revisit = len(body) >= least and i is not None and i != first
            digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
            expected.append((i and str(i), len(body), digest, "revisit" if revisit else "response", str(first) if revisit else None))
        assert sorted(((c.page, c.bytes, c.digest, c.type, c.refers_to) for c in found), key=str) == sorted(expected, key=str)
    archive = warc.Archive(spark, folder)
    for i, url, html in PAGES:
        if url and i != 7:
            assert [c["page"] for c in archive.find(url) if c["page"] == (i and str(i))], url
    (capture,) = archive.find("http://b.org/x%20y")
    fields, payload = archive.read(capture)
    assert fields["warc-target-uri"] == "http://b.org/x%20y" and payload == b"<p>one</p>"
    assert len(archive.find("http://www.example.com/a?b=1")) == 3 and archive.find("http://nowhere.org") == []


def test_lookup_by_directory(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK", 3)
    urls = [f"http://site{i % 7}.org/{i:03}" for i in range(60)] + ["http://site3.org/often"] * 8
    folder = f"{shared_root(spark)}/archive-{new_run_id()}"
    warc.write_archive(spark.createDataFrame([(i, u, f"<p>{i}</p>") for i, u in enumerate(urls)], "page_id long, url string, html string"), folder)
    blocks = warc.build_index(spark, folder).count()
    files = glob.glob(f"{folder.removeprefix('file:')}/index/*.parquet")
    assert sum(pq.ParquetFile(f).num_row_groups for f in files) == blocks  # each can be read alone
    archive = warc.Archive(spark, folder)
    assert len(archive.directory) == blocks >= len(urls) / 3 and archive.first_keys == sorted(archive.first_keys)
    assert all(len(archive.blocks_with(warc.url_key(u))) == 1 for u in urls[:60])
    for url in (urls[0], urls[31], urls[59], urls[-1]):
        assert sorted(int(c["page"]) for c in archive.find(url)) == [i for i, u in enumerate(urls) if u == url]
    assert archive.find("http://a.aaa/") == archive.find("http://site3.org/0035") == archive.find("http://z.zzz/") == []


def test_empty_archive(spark):
    folder = f"{shared_root(spark)}/archive-{new_run_id()}"
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.captures(warc.build_index(spark, folder)).count() == 0
    assert warc.Archive(spark, folder).find("http://nowhere.org") == []
