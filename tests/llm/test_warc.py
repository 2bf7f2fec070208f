"""Archives written and read back, and archives damaged on purpose."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from shelfspark.llm import warc

LONG = "<p>añb</p>" * 20
# Invented pages: shared payloads, short and missing ones, a url with line breaks, repeated rows and missing keys.
PAGES = [(5, "http://a.example/5", LONG), (3, "http://a.example/3", LONG), (9, None, LONG), (3, "http://a.example/3", LONG),
         (1, "http://b.example/ 1\r\nX: y", "short"), (2, "http://b.example/2", "short"), (4, "http://b.example/4", None), (6, "http://b.example/6", ""),
         (None, "http://c.example", LONG), (7, "http://c.example/7", "z" * 300_000), (8, "u", "q" * 100), (10, "u", "q" * 100), (11, "u", "r" * 99), (12, "u", "r" * 99)]
SCHEMA = "page_id long, url string, html string"


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_pages_survive_the_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, SCHEMA).withColumn("digest", F.lit(1)).withColumn("part", F.lit("x"))
    files = warc.write_archives(pages, f"file://{tmp_path}/archives", archive_bytes=1000)
    rows = [r for r in warc.read_archives(files).collect() if r.type != "warcinfo"]
    assert files.agg(F.sum("records")).first()[0] == len(rows) == len(PAGES)
    first = {LONG: 3, "q" * 100: 8}
    want = sorted((str(i), sha(html), len((html or "").encode()), "revisit" if html in first and i != first[html] else "response",
                   f"{warc.PAGE_ID}{first[html]}" if html in first and i != first[html] else "") for i, _, html in PAGES)
    got = sorted((r.record_id.removeprefix(warc.PAGE_ID) if "uuid" not in r.record_id else "None", r.payload_digest, r.payload_bytes, r.type, r.refers_to or "") for r in rows)
    assert got == want
    assert {(r.record_id, r.payload.decode()) for r in rows if r.type == "response"} == {
        (f"{warc.PAGE_ID}{i}", html or "") for i, _, html in PAGES if i is not None and (html not in first or i == first[html])}
    assert {r.uri for r in rows if r.record_id == f"{warc.PAGE_ID}1"} == {"http://b.example/%201%0D%0AX:%20y"}


def test_every_record_is_a_gzip_member_and_the_file_a_plain_archive(spark, tmp_path):
    archive, = warc.write_archives(spark.createDataFrame(PAGES[:1], SCHEMA), str(tmp_path)).collect()
    data = open(archive.archive, "rb").read()
    text = gzip.decompress(data).decode()
    assert data.count(b"\x1f\x8b\x08") == text.count("WARC/1.1\r\n") == 2
    assert text.endswith(f"Content-Length: {len(LONG.encode())}\r\n\r\n{LONG}\r\n\r\n")


def test_no_pages(spark, tmp_path):
    files = warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert files.count() == 0 and warc.read_archives(files).count() == 0


def test_query_reports_every_page(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "html").collect()
    least = {}
    for r in pages:
        least[r.html or ""] = min(r.page_id, least.get(r.html or "", r.page_id))
    want = []
    for r in pages:
        html = r.html or ""
        other = least[html] if len(html.encode()) >= 100 and least[html] != r.page_id else None
        want.append((r.page_id, len(html.encode()), sha(html), "response" if other is None else "revisit", other))
    assert sorted(map(tuple, warc.archived_pages(spark, odd).collect())) == sorted(want)


def read(data):
    return [warc.read_record(m) for m in warc.members(io.BytesIO(data))]


def record(payload=b"x" * 70_000, digest=None, length=None):
    digest = digest or "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return gzip.compress(f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: {digest}\r\nContent-Length: {length or len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n")


def test_reader_takes_records_of_other_writers():
    a, b = read(record() + record(b""))
    assert (a.type, a.payload, b.payload_bytes, b.record_id) == ("resource", b"x" * 70_000, 0, None)


@pytest.mark.parametrize("data", [record(digest="sha1:" + "A" * 32), record(length=69_999), record(length=70_001), record(length=80_000), record()[:-9],
                                  record()[:200], record() + b"trailing", gzip.compress(b"no record")])
def test_damage_is_reported(data):
    with pytest.raises(warc.DamagedArchive):
        read(data)
