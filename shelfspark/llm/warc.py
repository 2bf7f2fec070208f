"""Archive web pages as WARC files and read such files back, one record at a time.

Every record is a gzip member of its own, so a reader can stop or start at any record. Pages with
equal payloads are stored once: the others become revisit records that name the stored one.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.session import new_run_dir, stored

# Shorter payloads are always stored, since a revisit record would not be smaller.
LEAST_SHARED = 100
ARCHIVE_BYTES = 1 << 30
# Bytes read, inflated and hashed at a time.
PIECE = 1 << 15
GZIP = 16 + zlib.MAX_WBITS
END = b"\r\n\r\n"
PAGE_ID = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FILES = "archive string, records bigint"
RECORDS = ("record_id string, type string, uri string, date string, refers_to string, payload_digest string, "
           "payload_bytes bigint, payload binary")


class DamagedArchive(ValueError):
    """An archive ends early, its lengths disagree, or a payload does not match its digest."""


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def member(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """One record as a gzip member; fields without a value are left out."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    packer = zlib.compressobj(wbits=GZIP)
    lines = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode()
    return packer.compress(lines) + packer.compress(block) + packer.compress(END) + packer.flush()


def page_member(page_id: int | None, uri: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """The response record of a page, or its revisit record if the page ``first`` has the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [
        ("WARC-Type", "response" if first is None else "revisit"),
        ("WARC-Record-ID", f"<{PAGE_ID}{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"),
        ("WARC-Date", date),
        # Line breaks and the like would end the field early.
        ("WARC-Target-URI", uri and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", uri)),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if first is None:
        return member(fields, http + payload)
    return member([*fields, ("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{PAGE_ID}{first}>")], http)


def with_first_copy(rows: DataFrame, least: int) -> DataFrame:
    """Add ``first``: the smallest id among rows of equal ``digest``, null for that row and for short payloads.

    A payload may belong to a large share of all rows. So rows are dealt by digest and a part of
    their id, and the few shared payloads are handed to every part that holds a copy.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id", "uri"), F.lit(parts)).cast("int"))
    shared = (dealt.filter(F.octet_length("payload") >= least).groupBy("digest", "part")
              .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
              .groupBy("digest").agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.collect_list("part").alias("parts"))
              .filter("n > 1").select("digest", "first", F.explode("parts").alias("part")))
    return dealt.join(shared, ["digest", "part"], "left").withColumn("first", F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   least: int = LEAST_SHARED, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record per page below ``folder`` and return the files: ``archive``, ``records``.

    Of pages with equal payloads of at least ``least`` bytes, the one with the smallest key is stored
    and the others refer to it. A null payload is empty. A page without a key gets a random record id
    and is never referred to; rows that repeat the stored page's key are stored as well. Other columns
    are not read. An empty table gives no files.

    Tasks write files with names of their own. Only files of tasks that succeeded are returned, so
    a task that is repeated after a loss adds no record twice. Use only the returned files.
    """
    rows = pages.select(F.col(key).cast("bigint").alias("id"), F.col(url).alias("uri"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))
    rows = with_first_copy(rows.withColumn("digest", F.unhex(F.sha2("payload", 256))), least)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    info = member([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", date),
                   ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _folder(folder)
        system.create_dir(root, recursive=True)
        out, name, records = None, "", 0

        def closed() -> Iterator[pa.RecordBatch]:
            if out is not None:
                out.close()
                yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records]})

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("id", "uri", "payload", "digest", "first"))):
                page_id, uri, content, digest, first = (x.as_py() for x in row)
                if out is None or out.tell() >= archive_bytes:
                    yield from closed()
                    name, records = f"{uuid.uuid4()}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(info)
                out.write(page_member(page_id, uri, content, digest.hex(), first, date))
                records += 1
        yield from closed()

    return stored(rows.select("id", "uri", "payload", "digest", "first").mapInArrow(written, FILES))


class _Pieces:
    """The inflated bytes of one gzip member, taken in order."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.held = pieces, b""

    def _more(self) -> bytes:
        piece = next(self.pieces, None)
        if piece is None:
            raise DamagedArchive("a record is shorter than its lengths say")
        return piece

    def until(self, mark: bytes) -> bytes:
        while (at := self.held.find(mark)) < 0:
            self.held += self._more()
        found, self.held = self.held[:at], self.held[at + len(mark):]
        return found

    def take(self, count: int) -> Iterator[bytes]:
        while count > 0:
            piece = self.held or self._more()
            yield piece[:count]
            self.held = piece[count:]
            count -= min(count, len(piece))

    def rest(self) -> bytes:
        return self.held + b"".join(self.pieces)


def members(file: BinaryIO) -> Iterator[_Pieces]:
    """The gzip members of a file. Each is inflated piece by piece, and must be used up before the next."""
    waiting = file.read(PIECE)

    def inflated() -> Iterator[bytes]:
        nonlocal waiting
        unpacker = zlib.decompressobj(GZIP)
        while not unpacker.eof:
            if not waiting and not (waiting := file.read(PIECE)):
                raise DamagedArchive("the archive ends inside a record")
            try:
                piece = unpacker.decompress(waiting, PIECE)
            except zlib.error as error:
                raise DamagedArchive(str(error)) from error
            waiting = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
            if piece:
                yield piece

    while waiting or (waiting := file.read(PIECE)):
        yield _Pieces(inflated())


@dataclass
class Record:
    """What a record says about its payload; ``payload`` is null for revisits and where it was not asked for."""

    record_id: str | None
    type: str | None
    uri: str | None
    date: str | None
    refers_to: str | None
    payload_digest: str
    payload_bytes: int
    payload: bytes | None


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_record(data: _Pieces, keep_payload: bool = True) -> Record:
    """Read one record to its end; its lengths must fit and its payload must match its digest."""
    fields = _fields(data.until(END))
    try:
        left = int(fields["content-length"])
    except (KeyError, ValueError) as error:
        raise DamagedArchive("a record has no valid length") from error
    http = {}
    if fields.get("content-type", "").startswith("application/http"):
        head = data.until(END)
        http, left = _fields(head), left - len(head) - len(END)
    method, _, expected = fields.get("warc-payload-digest", "sha256:").partition(":")
    found, size, kept = hashlib.new(method), 0, []
    for piece in data.take(left):
        found.update(piece)
        size += len(piece)
        if keep_payload:
            kept.append(piece)
    if left < 0 or data.rest() != END:
        raise DamagedArchive("a record is longer than its lengths say")
    revisit = fields.get("warc-type") == "revisit"
    if not revisit and expected not in ("", found.hexdigest(), base64.b32encode(found.digest()).decode()):
        raise DamagedArchive(f"the payload of {fields.get('warc-record-id')} does not match its digest")
    name = lambda field: fields[field].strip("<>") if field in fields else None
    return Record(name("warc-record-id"), fields.get("warc-type"), name("warc-target-uri"), fields.get("warc-date"), name("warc-refers-to"),
                  expected or found.hexdigest(), int(http.get("content-length", 0)) if revisit else size,
                  b"".join(kept) if keep_payload and not revisit else None)


def read_archives(archives: DataFrame, keep_payload: bool = True) -> DataFrame:
    """The records of WARC files, named in column ``archive``: one row per record, see :class:`Record`.

    Each file is read from start to end by one task in pieces of fixed size. Without
    ``keep_payload``, payloads are verified but not returned, so memory does not depend on their
    length. ``payload_digest`` comes without the name of its method. Revisit records state length and
    digest of the payload they refer to. A damaged file raises :class:`DamagedArchive`.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                system, path = _folder(archive)
                rows, size = [], 0
                with system.open_input_stream(path, compression=None) as file:
                    for data in members(file):
                        record = read_record(data, keep_payload)
                        rows.append(vars(record))
                        size += 1000 + len(record.payload or b"")
                        if size > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema([(c, number if c == "payload_bytes" else pa.binary() if c == "payload" else text) for c in Record.__annotations__])
    files = archives.select("archive")
    return files.repartition(max(1, files.count())).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and report how each page is stored."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    records = read_archives(write_archives(pages, new_run_dir(spark, "archives")), keep_payload=False)
    page = lambda c: F.expr(f"try_cast(substring({c}, {len(PAGE_ID) + 1}) as bigint)")
    return records.filter(F.col("type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"))
