"""WARC archives: round trip of pages, and salvage of deliberately damaged files."""

import gzip
import hashlib
import tempfile

import pyarrow as pa
import pytest

from panelcast.llm.warc import Record, _record, read_archives, salvage, write_archives


def members(n=6):
    return [_record("response", i, f"http://x/{i}", None, "sha1:A", 3000, bytes([65 + i]) * 3000) for i in range(n)]


def read(data):
    """Page numbers and gaps, in order."""
    found = list(salvage(pa.BufferReader(data)))
    return [f.fields["warc-record-id"] if isinstance(f, Record) else f for f in found]


def page(i):
    return f"<urn:page:{i}>"


@pytest.mark.parametrize("plain", [False, True])
def test_damaged_record_is_left_out(plain):
    parts = [gzip.decompress(m) for m in members()] if plain else members()
    broken = bytearray(parts[2])
    broken[len(broken) // 2] ^= 255  # made-up damage
    start = len(b"".join(parts[:2]))
    assert read(b"".join([*parts[:2], bytes(broken), *parts[3:]])) == [
        page(0), page(1), (start, start + len(broken)), page(3), page(4), page(5)]


def test_junk_cut_end_and_empty_file():
    parts = members(3)
    whole = b"".join(parts)
    assert read(b"junk\x1f\x8b\x08" + whole) == [(0, 7), page(0), page(1), page(2)]
    assert read(whole[:-5]) == [page(0), page(1), (len(whole) - len(parts[2]), len(whole) - 5)]
    assert read(b"") == []
    assert read(b"nothing here") == [(0, 12)]


def test_members_of_many_records():
    plain = [gzip.decompress(m) for m in members()]
    whole = gzip.compress(b"".join(plain), mtime=0)
    assert read(whole + members(1)[0]) == [*map(page, range(6)), page(0)]
    broken = plain[2].replace(b"C" * 9, b"D" * 9, 1)  # made-up damage inside an intact member
    mixed = gzip.compress(b"".join([*plain[:2], broken, *plain[3:]]), mtime=0)
    assert read(mixed + members(1)[0]) == [page(0), page(1), page(3), page(4), page(5), (0, len(mixed)), page(0)]
    stored = gzip.compress(b"".join(plain), 0, mtime=0)
    cut = stored[:len(stored) * 5 // 12]
    assert read(cut) == [page(0), page(1), (0, len(cut))]
    damaged = bytearray(stored)
    damaged[len(stored) // 2 + 1000] ^= 255  # made-up damage
    assert read(bytes(damaged)) == [page(0), page(1), page(2), page(4), page(5), (0, len(damaged))]


def test_pages_round_trip(spark):
    same, small = "é" * 600, "s" * 999
    rows = [(1, "http://a", same), (5, "u\r\nrl", same), (3, None, same), (2, "b", small), (4, "b", small), (6, "c", None),
            (7, "c", ""), (9, "d", "\r\n\r\nWARC/1.1\r\n" * 200)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, digest int")
    path = "file://" + tempfile.mkdtemp(prefix="warc-")
    files = write_archives(pages, path, file_bytes=500)
    got = {r.page_id: r for r in read_archives(files, path).collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        payload = (html or "").encode()
        assert got[i].payload_bytes == len(payload) and got[i].payload_digest == hashlib.sha1(payload).hexdigest()
        revisit = i in (1, 3)
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 5) if revisit else ("response", None))
    assert read_archives(write_archives(pages.limit(0), path), path).collect() == []
