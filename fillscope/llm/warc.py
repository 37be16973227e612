"""Read and write web archives (WARC) as a table of record chunks.

A record is one or more rows of ``record_id``, ``chunk_no``, ``is_last``, ``head`` and ``data``. The
first row's ``head`` holds the headers, and each row's ``data`` holds the next chunk of the payload.
The writer and reader stream these rows, so neither has to buffer a whole record, however large.

Executors open the archives through Arrow's file systems, which support local and network folders,
HDFS, S3, GCS and Azure.
"""

import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.llm.expressions import empty_if_null
from fillscope.llm.skew import (
    SALT,
    explode_salts,
    salted_join,
    aggregate_salted,
    with_salt,
)
from fillscope.llm.tasks import SLICE_SIZE, Batches, Columns, slice_batches, map_batches
from fillscope.llm.warc_format import RECORD_END, read_chunks
from fillscope.operators.lookup import broadcast_if_small
from fillscope.scratch import store
from fillscope.sources.files import Folder

CHUNK_BYTES = 1024 * 1024
FILE_BYTES = 256 * 1024 * 1024

# The extension field linking a record to its source row, and the WARC profile for duplicate payloads.
PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 31
_CHUNK_SCHEMA = """path string, record_id string, chunk_no int, is_last boolean, head binary,
    data binary, fields map<string, string>, bytes_so_far long, digest_so_far string"""


def build_page_records(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` into the chunks of one WARC record.

    The payload is the HTML in UTF-8, or empty if null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the rows with the largest id become responses, and the others become revisits
    that refer to one of these and have no payload. A row with a null id is always a response, and a
    null URL defaults to ``about:blank``. Record ids derive from id, URL, payload and time, so
    duplicate rows produce duplicate records. Other columns are ignored.
    """
    date = F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    captures = (
        pages.select(
            "page_id",
            _encode_target_uri("url").alias("uri"),
            empty_if_null("html").cast("binary"),
        )
        .toDF("page_id", "uri", "payload")
        # SHA-1 collisions can be crafted, so duplicate payloads must also match on a second hash.
        .withColumns(
            {"digest": F.sha1("payload"), "second_hash": F.xxhash64("payload")}
        )
        .withColumn(
            "record_id",
            _name_based_uuid(F.concat_ws(" ", "page_id", "uri", "digest", date)),
        )
    )
    captures = with_salt(captures, "page_id")
    dedup_keys = ["digest", "second_hash"]
    eligible = captures.filter(
        F.isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes)
    )
    canonical_record = F.max(F.struct("page_id", "record_id", "uri"))
    aggregates = {"original": canonical_record, "least": F.min("page_id")}
    originals = aggregate_salted(eligible, dedup_keys, aggregates).filter(
        "least < original.page_id"
    )
    records = (
        captures.join(
            broadcast_if_small(explode_salts(originals)), [*dedup_keys, SALT], "left"
        )
        .withColumn(
            "original", F.when(F.expr("page_id < original.page_id"), F.col("original"))
        )
        .withColumn(
            "body", F.when(F.isnull("original"), F.col("payload")).otherwise(F.lit(b""))
        )
        .select("record_id", _build_headers(date).alias("head"), "body")
    )
    last_chunk_no = F.greatest(
        F.ceil(F.length("body") / chunk_bytes) - 1, F.lit(0)
    ).cast("int")
    chunk_no = F.col("chunk_no")
    return records.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    ).select(
        "record_id",
        chunk_no,
        (chunk_no == last_chunk_no).alias("is_last"),
        F.when(chunk_no == 0, F.col("head")).alias("head"),
        F.substring("body", chunk_no * chunk_bytes + 1, chunk_bytes).alias("data"),
    )


def write_archives(
    chunks: DataFrame, folder: str, file_bytes: int = FILE_BYTES, level: int = 1
) -> DataFrame:
    """Write a chunk table as ``.warc.gz`` files, and return their ``path``, ``records``, ``bytes``.

    A record's chunks must be consecutive within one partition, as ``build_page_records`` and
    ``read_archives`` produce them. Each record is a gzip member compressed at ``level``, and files
    roll over after ``file_bytes``. Each task attempt writes its own files. The returned manifest
    lists only the files of successful attempts, so always read the archives through it.
    """
    output_dir = Folder(chunks.sparkSession, folder).path

    def write_partition(batches: Batches) -> Iterator[Columns]:
        rows = chain.from_iterable(
            zip(*(column.to_pylist() for column in batch.columns))
            for batch in slice_batches(batches, "data")
        )
        for first_row in rows:
            path = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            record_count, size = _write_file(
                path, chain([first_row], rows), file_bytes, level
            )
            yield [path], [record_count], [size]

    projected = chunks.select("record_id", "chunk_no", "is_last", "head", "data")
    return store(
        map_batches(
            projected, write_partition, "path string, records long, bytes long"
        ),
        "manifest",
    )


def read_archives(
    manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True
) -> DataFrame:
    """Stream the plain or gzipped archives listed in the ``path`` column into a chunk table.

    Each chunk also has its ``path``, the record's header ``fields``, and ``bytes_so_far`` and
    ``digest_so_far``, which on the last chunk describe the whole payload. If ``with_data`` is false,
    payloads are read and hashed but not returned. A corrupt archive fails the job.
    """

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            filesystem, fs_path = _resolve_filesystem(path)
            with filesystem.open_input_stream(fs_path) as stream:
                rows, size = [], 0
                for chunk in read_chunks(
                    io.BufferedReader(stream, CHUNK_BYTES), chunk_bytes
                ):
                    size += len(chunk.data) + len(chunk.head or b"")
                    rows.append(
                        (path, *(chunk if with_data else chunk._replace(data=None)))
                    )
                    if size >= SLICE_SIZE:
                        yield list(zip(*rows))
                        rows, size = [], 0
                if rows:
                    yield list(zip(*rows))

    paths = manifest.select("path").dropna()
    return map_batches(
        paths.repartition(max(1, paths.count())), read_partition, _CHUNK_SCHEMA
    )


def resolve_payloads(chunks: DataFrame) -> DataFrame:
    """Get each record's payload size and digest, resolving revisits to their original records.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the
    revisited page), ``url`` and ``record_id``. A revisit whose response is missing gets nulls.
    """
    fields = F.col("fields")
    metadata = chunks.filter("is_last").select(
        fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        F.struct("bytes_so_far", "digest_so_far").alias("payload"),
        fields["warc-type"].alias("record_type"),
        F.coalesce(fields["warc-refers-to"], F.col("record_id")).alias("source"),
        fields["warc-target-uri"].alias("url"),
        "record_id",
    )
    records = with_salt(store(metadata, "records"), "record_id")
    is_revisit = F.col("record_type") == "revisit"
    originals = (
        records.filter(~is_revisit)
        .select("record_id", F.struct("page_id", "payload"))
        .toDF("source", "original")
        .join(aggregate_salted(records.filter(is_revisit), ["source"], {}), "source")
        .dropDuplicates(["source"])
    )
    payload = F.when(is_revisit, F.col("original.payload")).otherwise(F.col("payload"))
    return salted_join(records, originals, ["source"], "left").select(
        "page_id",
        payload["bytes_so_far"].alias("payload_bytes"),
        payload["digest_so_far"].alias("payload_digest"),
        "record_type",
        F.when(is_revisit, F.col("original.page_id")).alias("refers_to"),
        "url",
        "record_id",
    )


def _encode_target_uri(url: str) -> Column:
    """Percent-encode the URL characters that would break a header line."""
    uri = F.coalesce(url, F.lit("about:blank"))
    for character in "\t\n\r ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def _name_based_uuid(name: Column) -> Column:
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_headers(date: Column) -> Column:
    """Build the WARC and HTTP headers for a capture, omitting fields with null values."""
    http_header = F.concat(
        F.lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        F.length("payload"),
        F.lit("\r\n\r\n"),
    )
    is_revisit = F.isnotnull("original")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header).cast("long") + F.length("body"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header).cast(
        "binary"
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for ``path`` and the path within it.

    Local paths skip URI parsing because Spark adds a scheme but does not percent-encode them.
    """
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _write_file(
    path: str, rows: Iterable[tuple], file_bytes: int, level: int
) -> tuple[int, int]:
    """Write whole records until ``file_bytes`` is reached. Return the record count and file size."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    record_count, expected_chunk = 0, None
    with filesystem.open_output_stream(fs_path, compression=None) as file:
        for record_id, chunk_no, is_last, head, data in rows:
            if (record_id, chunk_no) != (expected_chunk or (record_id, 0)):
                raise ValueError(
                    f"Chunk {chunk_no} of record {record_id} is out of order"
                )
            if chunk_no == 0:
                compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
                file.write(compressor.compress(head))
            file.write(compressor.compress(data))
            expected_chunk = None if is_last else (record_id, chunk_no + 1)
            if is_last:
                file.write(compressor.compress(RECORD_END) + compressor.flush())
                record_count += 1
                if file.tell() >= file_bytes:
                    break
        if expected_chunk:
            raise ValueError(f"Record {expected_chunk[0]} lacks its last chunk")
        return record_count, file.tell()
