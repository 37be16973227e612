"""Tests for WARC I/O, using round trips and manually built or parsed records. All pages are synthetic."""

import gzip
import hashlib
import io
import random
import tracemalloc
from datetime import UTC, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from fillscope.llm import warc
from fillscope.llm.warc_format import read_chunks
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.samples import random_text, table

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 1, 2, 12, tzinfo=UTC)

LARGE = "é" * 500
FORGED = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
HUGE_TEXT = random_text(random.Random(0), 50_000)
PAGE_ROWS = [
    (1, "http://a.example/1", LARGE),
    (2, "http://a.example/2\r\nWARC-Type: forged", LARGE),
    (9, None, LARGE),
    (9, None, LARGE),
    (None, "http://a.example/none", LARGE),
    (3, "http://a.example/3", LARGE[1:] + "e"),
    (4, "http://a.example/ü", LARGE[1:] + "e"),
    (5, "", None),
    (6, "http://a.example/6", ""),
    (7, "http://a.example/7", FORGED),
    (8, "http://a.example/8", HUGE_TEXT),
]


def _expected_records() -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGE_ROWS]
    return [
        (page_id, len(data), hashlib.sha1(data).hexdigest())
        + (("revisit", 9) if page_id in (1, 2) else ("response", None))
        for page_id, data in payloads
    ]


@pytest.fixture(scope="module")
def chunks(spark):
    return warc.build_page_records(
        table(spark, PAGE_ROWS, PAGES_SCHEMA), NOON, chunk_bytes=333
    )


def test_pages_round_trip_through_rewritten_archives(chunks, tmp_path):
    manifest = warc.write_archives(chunks, str(tmp_path / "first 100%"), file_bytes=500)
    assert manifest.count() > 3 and manifest.groupBy().sum("records").first()[0] == len(
        PAGE_ROWS
    )
    copy_manifest = warc.write_archives(
        warc.read_archives(manifest, 4096), str(tmp_path / "second")
    )
    resolved = warc.resolve_payloads(warc.read_archives(copy_manifest, with_data=False))
    assert_same_rows(resolved.drop("url", "record_id"), _expected_records())


def test_chunks_have_bounded_size_and_running_digest(chunks, tmp_path):
    all_chunks = warc.read_archives(warc.write_archives(chunks, str(tmp_path)), 50_000)
    page_chunks = all_chunks.filter("fields['page-id'] = '8'").sort("chunk_no")
    payload = b""
    for data, length, digest in collect_rows(
        page_chunks.select("data", "bytes_so_far", "digest_so_far")
    ):
        payload += data
        assert len(data) <= 50_000
        assert (length, digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert payload == HUGE_TEXT.encode()


def test_record_layout_conforms_to_warc_spec(spark, tmp_path):
    pages = table(spark, [(7, "http://a.example/", "<p>é")], PAGES_SCHEMA)
    warc.write_archives(warc.build_page_records(pages, NOON), str(tmp_path))
    (file,) = tmp_path.iterdir()
    header, _, body = gzip.decompress(file.read_bytes()).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2024-01-02T12:00:00Z")
    assert body.startswith(b"HTTP/1.1 200 OK\r\n")
    assert body.endswith("\r\n\r\n<p>é\r\n\r\n".encode())
    assert int(fields["Content-Length"]) == len(body) - 4


def test_streams_large_record_with_bounded_memory(tmp_path):
    size = 64 * 2**20
    with open(tmp_path / "large.warc", "w+b") as file:
        file.write(
            b"WARC/1.0\r\nWARC-Type:\r\n resource\r\nContent-Length: %d\r\n\r\n" % size
        )
        file.truncate(file.tell() + size)
        file.seek(0)
        tracemalloc.start()
        (last,) = (chunk for chunk in read_chunks(file, 2**16) if chunk.is_last)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert (last.bytes_so_far, last.fields["warc-type"]) == (size, "resource")
    assert peak < 2**20


# Each archive is intentionally malformed.
@pytest.mark.parametrize(
    "content",
    [b"<html>", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut"],
)
def test_malformed_archive_raises(content):
    with pytest.raises(ValueError):
        list(read_chunks(io.BytesIO(content), 4))


def test_missing_chunk_raises(chunks, tmp_path):
    with pytest.raises((PythonException, Py4JJavaError), match="out of order"):
        warc.write_archives(chunks.filter("chunk_no != 1"), str(tmp_path))


def test_empty_input_writes_no_archives(spark, tmp_path):
    manifest = warc.write_archives(
        warc.build_page_records(table(spark, [], PAGES_SCHEMA), NOON), str(tmp_path)
    )
    assert warc.resolve_payloads(warc.read_archives(manifest)).isEmpty()
    assert not any(tmp_path.iterdir())
