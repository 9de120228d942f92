"""WARC archives: writing pages with revisit records, and a reader that salvages damage.

Archives are written as gzip members, one per record, in files of bounded size;
members read may hold any number of records.  The reader checks every record (gzip checksum, header, length, digest).  Where a
check fails it searches for the next gzip member or version line that starts a
valid record, goes on from there and reports the bytes it had to leave out.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read, with_workers
from panelcast.session import run_dir

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 32 << 20
READ_BYTES = 1 << 18
MAX_HEADER_BYTES = 1 << 16
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
_START = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))


class Damaged(Exception):
    """The bytes at this offset are no valid record."""


@dataclass
class Record:
    """One record: where it starts, its named fields and its block."""

    offset: int
    fields: dict[str, str] = field(default_factory=dict)
    block: bytes = b""


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _parse(data: bytes, offset: int, start: int = 0) -> tuple[Record, int]:
    """The record at ``start`` of ``data`` and the place after it and the two line ends that follow."""
    end = data.find(b"\r\n\r\n", start) if data.startswith(VERSION, start) else -1
    if end < 0:
        raise Damaged("no record header")
    named = [line.partition(b":") for line in data[start:end].split(b"\r\n")[1:]]
    fields = {name.decode("latin-1").strip().lower(): value.decode("utf-8", "replace").strip() for name, _, value in named}
    if not fields.get("content-length", "").isdigit():
        raise Damaged("no content length")
    first, last = end + 4, end + 4 + int(fields["content-length"])
    if data[last:last + 4] != b"\r\n\r\n":
        raise Damaged("the block is cut or longer than stated")
    block = data[first:last]
    if "warc-block-digest" in fields and fields["warc-block-digest"] != _digest(block):
        raise Damaged("the block has another digest")
    return Record(offset, fields, block), last + 4


def _before_damage(source, offset: int, damaged: int) -> tuple[bytes, int]:
    """What the member at ``offset`` holds up to an error in the part read at ``damaged``, and where the error is."""
    unzip, data = zlib.decompressobj(31), []
    for at in range(offset, damaged, READ_BYTES):
        data.append(unzip.decompress(source.read_at(READ_BYTES, at)))
    try:
        for byte in source.read_at(READ_BYTES, damaged):
            data.append(unzip.decompress(bytes([byte])))
            damaged += 1
    except zlib.error:
        pass
    return b"".join(data), damaged


def _member(source, offset: int) -> tuple[list[Record], bool, int | None, int]:
    """Records of the gzip member at ``offset``, whether they are all of it, the offset after it, and how far it was read.

    A member that is cut or damaged has no known end.  Records of a cut one
    count if more of it follows them, those of a damaged one if they have a
    digest.
    """
    unzip, parts, at, damaged = zlib.decompressobj(31), [], offset, False
    try:
        while not unzip.eof and (part := source.read_at(READ_BYTES, at)):
            parts.append(unzip.decompress(part))
            at += len(part)
        data = b"".join(parts)
    except zlib.error:
        (data, at), damaged = _before_damage(source, offset, at), True
    records, complete, start = [], unzip.eof and not damaged and bool(data), 0
    following = at - len(unzip.unused_data) if unzip.eof and not damaged else None
    while 0 <= start < len(data):
        try:
            record, after = _parse(data, offset, start)
        except Damaged:
            complete, start = False, data.find(VERSION, start + 1)
            continue
        if following is not None or ("warc-block-digest" in record.fields if damaged else after < len(data)):
            records.append(record)
        start = after
    return records, complete, following, at


def _plain(source, offset: int) -> tuple[Record, int]:
    """The uncompressed record at ``offset`` and the offset after it."""
    head = source.read_at(MAX_HEADER_BYTES, offset)
    length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)\s*\r\n", head.partition(b"\r\n\r\n")[0] + b"\r\n")
    if not length or offset + int(length[1]) > source.size():
        raise Damaged("no content length, or more than the file holds")
    record, size = _parse(source.read_at(head.index(b"\r\n\r\n") + int(length[1]) + 8, offset)
                          if b"\r\n\r\n" in head else b"", offset)
    return record, offset + size


def _next_start(source, offset: int, plain_from: int) -> int:
    """Where the next member, or from ``plain_from`` on the next version line, may start, or the end of the file."""
    while part := source.read_at(READ_BYTES, offset):
        for found in _START.finditer(part):
            if found[0] == MEMBER or offset + found.start() >= plain_from:
                return offset + found.start()
        if len(part) < READ_BYTES:
            break
        offset += len(part) - len(VERSION) + 1
    return source.size()


def salvage(source) -> Iterator[Record | tuple[int, int]]:
    """Valid records of a seekable archive in file order, and (start, end) of every byte gap.

    Records of one gzip member share its offset.  If part of a member is left
    out, the gap starts where the member does and follows its valid records.
    """
    offset, gap, end = 0, None, source.size()
    while offset < end:
        records, complete, following, reached = [], False, None, 0
        start = source.read_at(len(VERSION), offset)
        if start.startswith(MEMBER):
            records, complete, following, reached = _member(source, offset)
        elif start == VERSION:
            try:
                record, following = _plain(source, offset)
                records, complete = [record], True
            except Damaged:
                pass
        if records and gap is not None:
            yield gap, offset
            gap = None
        yield from records
        if not complete and gap is None:
            gap = offset
        offset = _next_start(source, offset + 1, reached if records else 0) if following is None else following
    if gap is not None:
        yield gap, end


def _record(kind: str, page: int | None, url: str | None, refers_to: int | None, digest: str, length: int,
            payload: bytes) -> bytes:
    """One gzip member holding a response, or a revisit without its payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % length
    block = http + payload
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": digest,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if kind == "revisit" else None,
        "Content-Type": "application/http; msgtype=response", "WARC-Block-Digest": _digest(block),
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def write_archives(pages: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write each row of ``pages`` as a record below ``path``; returns the list of files.

    Rows need page_id, url and html.  Of rows with equal payloads of at least
    1,000 bytes the one with the largest page_id holds the payload and the
    others refer to it; repeats of that very row hold it too.  A null html is
    an empty payload.  Files of a failed or repeated task stay unlisted.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    keepers = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").select("digest", "keeper")
    linked = rows.join(keepers, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") == F.col("keeper"), None).otherwise(F.col("keeper")).alias("refers_to"))

    def write(batches):
        target, folder = fs.FileSystem.from_uri(path)
        target.create_dir(folder)
        out, listed = None, []
        for batch in batches:
            for page, url, payload, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    listed.append([f"{folder}/{uuid4().hex}.warc.gz", 0])
                    out = target.open_output_stream(listed[-1][0], compression=None)
                kind = "response" if refers_to is None else "revisit"
                out.write(_record(kind, page, url, refers_to, _digest(payload), len(payload),
                                  payload if refers_to is None else b""))
                listed[-1][1] += 1
                if out.tell() >= file_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pylist([{"file": file, "records": n} for file, n in listed],
                                         pa.schema([("file", pa.string()), ("records", pa.int64())]))

    return linked.mapInArrow(write, "file string, records bigint").checkpoint()


RECORDS = pa.schema([
    ("file", pa.string()), ("offset", pa.int64()), ("gap_bytes", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def _page(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def _row(record: Record) -> dict:
    """What a record says about its page; a response's payload is measured, a revisit's is stated."""
    http, _, payload = record.block.partition(b"\r\n\r\n")
    row = {"offset": record.offset, "record_type": record.fields.get("warc-type"), "url": record.fields.get("warc-target-uri"),
           "page_id": _page(record.fields.get("warc-record-id")), "refers_to": _page(record.fields.get("warc-refers-to"))}
    if row["record_type"] == "response":
        return row | {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}
    length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    stated = record.fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return row | {"payload_bytes": int(length[1]) if length else None,
                  "payload_digest": base64.b32decode(stated).hex() if len(stated) == 32 else None}


def read_archives(files: DataFrame, path: str) -> DataFrame:
    """Records of the listed archives, plus a row with ``gap_bytes`` for every quarantined gap.

    ``files`` has a column ``file``; ``path`` names the storage they lie in.
    An archive without a valid record gives one gap; an empty one gives no row.
    """

    def scan(batches):
        source = fs.FileSystem.from_uri(path)[0]
        for batch in batches:
            for file in batch.column(0).to_pylist():
                with source.open_input_file(file) as archive:
                    rows = []
                    for found in salvage(archive):
                        rows.append({"file": file} | (
                            _row(found) if isinstance(found, Record) else {"offset": found[0], "gap_bytes": found[1] - found[0]}))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)

    schema = ("file string, offset bigint, gap_bytes bigint, page_id bigint, url string, payload_bytes bigint, "
              "payload_digest string, record_type string, refers_to bigint")
    # A task for each archive: the list is short, so Spark would read all of it in one.
    return files.select("file").repartition(max(1, files.count())).mapInArrow(scan, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then read back which record holds or refers to its payload."""
    path = run_dir(with_workers(spark), "warc")
    path = path if "://" in path or path.startswith("file:") else f"file://{path}"
    path = path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path
    files = write_archives(read(spark, tables_dir, "pages"), path)
    return read_archives(files, path).where("gap_bytes is null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
