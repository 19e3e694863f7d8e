"""Read and write WARC files (ISO 28500). Tasks stream one record at a time, so files may be of any size."""

import hashlib
import io
import posixpath
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_replace,
    replace,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from edgewise.plans.scratch import store
from edgewise.plans.shipping import ship_library
from edgewise.plans.skew import get_shuffle_partitions
from edgewise.sources.paths import StoragePath

GZIP_MARK = b"\x1f\x8b\x08"
RECORD_MARK = b"WARC/1."
RECORD_END = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS
READ_BYTES = 1 << 13
BUFFER_BYTES = 1 << 22
MAX_HEADER_BYTES = 1 << 22
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

INDEX_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
    }
)
RECORD_SCHEMA = INDEX_SCHEMA.append(pa.field("record_type", pa.string())).append(
    pa.field("content", pa.binary())
)


def to_arrow_uri(location: str) -> str:
    """Convert a Hadoop path string to an Arrow-compatible URI."""
    scheme, colon, rest = location.partition(":")
    return quote(ARROW_SCHEMES.get(scheme, scheme) + colon + rest, safe=":/@")


def open_location(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop path string to an Arrow filesystem and path, for use inside tasks."""
    return pyarrow.fs.FileSystem.from_uri(to_arrow_uri(location))


def write_warc(pages: DataFrame, folder: str, captured_at: datetime) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files in a new ``folder`` and return the record index.

    Each non-empty partition becomes one file of ``resource`` records, with one gzip member per record. Files are
    moved into place only when complete, so a retried task overwrites the whole file. The index has the first six
    columns of ``read_warc``. Save it, as its digests are the baseline for later audits.

    Null HTML produces an empty record, a null URL is omitted, and whitespace in a URL is percent-encoded. Record
    IDs are derived from the three columns, so duplicate rows are written with the same ID. Other columns are ignored.
    """
    target = StoragePath(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{target} already exists")
    target.make_folder()
    location = str(target)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        task, (fs, path) = TaskContext.get(), open_location(location)
        file_name = f"part-{task.partitionId():06d}.warc.gz"
        temp_path = f"{path}/.{file_name}.{task.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        ) as stream:
            for batch in chain([first_batch], batches):
                entries = []
                for record, *fields in zip(
                    batch["record"],
                    batch["record_id"].to_pylist(),
                    batch["url"].to_pylist(),
                ):
                    member = zlib.compress(record.as_buffer(), 1, GZIP_WBITS)
                    entries.append(
                        (
                            file_name,
                            stream.tell(),
                            len(member),
                            hashlib.sha256(member).hexdigest(),
                            *fields,
                        )
                    )
                    stream.write(member)
                yield _to_record_batch(entries, INDEX_SCHEMA)
        fs.move(temp_path, f"{path}/{file_name}")

    ship_library(pages.sparkSession)
    return store(
        _serialize_records(pages, captured_at).mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        )
    ).rows


def read_warc(spark: SparkSession, folder: str, with_content: bool = True) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``folder``. Gzipped files must have one gzip member per record.

    Returns ``file_name``, the ``offset``, ``length`` and SHA-256 ``digest`` of the stored bytes, ``record_id``,
    ``url``, ``record_type`` and, optionally, ``content``. Every byte of a file is accounted for: a corrupt byte
    range becomes a single row of type ``unreadable``, and parsing resumes at the next record.
    """
    schema = (
        RECORD_SCHEMA if with_content else RECORD_SCHEMA.remove(len(RECORD_SCHEMA) - 1)
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in (
            location for batch in batches for location in batch["path"].to_pylist()
        ):
            rows, buffered_bytes = [], 0
            for row in _read_file_rows(location):
                rows.append(row[: len(schema)])
                buffered_bytes += READ_BYTES + len(row[-1] or b"")
                if buffered_bytes > BUFFER_BYTES:
                    yield _to_record_batch(rows, schema)
                    rows, buffered_bytes = [], 0
            if rows:
                yield _to_record_batch(rows, schema)

    ship_library(spark)
    paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )
    return paths.repartition(get_shuffle_partitions(paths), "path").mapInArrow(
        read_files, from_arrow_schema(schema)
    )


def _serialize_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    def format_header(name: str, value: Column) -> Column:
        return coalesce(concat(lit(f"{name}: "), value, lit("\r\n")), lit(""))

    url = col("url").cast("string")
    for character in " \t\n\v\f\r":
        url = replace(url, lit(character), lit(quote(character)))
    row_hash = md5(to_json(struct("page_id", "url", xxhash64("html"))))
    record_id = regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    body = coalesce(col("html").cast("binary"), lit(b""))
    fields = pages.select(
        record_id.alias("record_id"),
        make_valid_utf8(url).alias("url"),
        body.alias("body"),
    )
    header = concat(
        lit("WARC/1.1\r\nWARC-Type: resource\r\n"),
        format_header("WARC-Record-ID", col("record_id")),
        format_header(
            "WARC-Date", lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
        ),
        format_header("WARC-Target-URI", col("url")),
        format_header("Content-Type", lit("text/html; charset=utf-8")),
        format_header("Content-Length", octet_length("body").cast("string")),
        lit("\r\n"),
    )
    return fields.select(
        "record_id",
        "url",
        concat(header.cast("binary"), "body", lit(RECORD_END)).alias("record"),
    )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, dtype) for values, dtype in zip(zip(*rows), schema.types)],
        schema=schema,
    )


def _read_file_rows(location: str) -> Iterator[tuple]:
    fs, path = open_location(location)
    file_name = posixpath.basename(path)
    marker, parse = (
        (GZIP_MARK, _parse_member)
        if file_name.endswith(".gz")
        else (RECORD_MARK, _parse_record)
    )
    with fs.open_input_file(path) as raw:
        stream = io.BufferedReader(raw, BUFFER_BYTES)
        size = raw.size()

        def index_range(start: int, end: int) -> tuple:
            stream.seek(start)
            digest = hashlib.sha256()
            for chunk_start in range(start, end, BUFFER_BYTES):
                digest.update(stream.read(min(BUFFER_BYTES, end - chunk_start)))
            return file_name, start, end - start, digest.hexdigest()

        last_record_end = offset = 0
        while offset < size:
            stream.seek(offset)
            try:
                fields, body = parse(stream, size)
            except (ValueError, zlib.error):
                offset = _find_marker(stream, marker, offset + 1, size)
                continue
            end = stream.tell()
            if last_record_end < offset:
                yield *index_range(
                    last_record_end, offset
                ), None, None, "unreadable", None
            yield *index_range(offset, end), *map(
                fields.get, ("warc-record-id", "warc-target-uri", "warc-type")
            ), body
            last_record_end = offset = end
        if last_record_end < size:
            yield *index_range(last_record_end, size), None, None, "unreadable", None


def _parse_record(stream: BinaryIO, size: int) -> tuple[dict[str, str], bytes]:
    """Parse the record at the current position into its header fields (keyed by lowercase name) and content."""
    limit = stream.tell() + MAX_HEADER_BYTES
    if not stream.readline(READ_BYTES).startswith(RECORD_MARK):
        raise ValueError("no record starts here")
    fields = {}
    while (line := stream.readline(limit - stream.tell())) != b"\r\n":
        if not line.endswith(b"\r\n") or line.startswith(RECORD_MARK):
            raise ValueError("the header does not end")
        name, _, value = line.partition(b":")
        fields.setdefault(
            name.decode(errors="replace").lower(),
            value.strip().decode(errors="replace"),
        )
    length = int(fields.get("content-length", ""))
    if not 0 <= length <= size - stream.tell():
        raise ValueError("the content does not fit")
    content = stream.read(length)
    if stream.read(len(RECORD_END)) != RECORD_END:
        raise ValueError("the record does not end where its header says")
    return fields, content


def _parse_member(stream: BinaryIO, size: int) -> tuple[dict[str, str], bytes]:
    decompressor = zlib.decompressobj(GZIP_WBITS)
    record = io.BytesIO()
    while not decompressor.eof:
        if stream.tell() >= size:
            raise ValueError("the member is cut short")
        record.write(decompressor.decompress(stream.read(READ_BYTES)))
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    length = record.tell()
    record.seek(0)
    parsed = _parse_record(record, length)
    if record.tell() < length:
        raise ValueError("the member holds more than one record")
    return parsed


def _find_marker(stream: BinaryIO, marker: bytes, start: int, size: int) -> int:
    """Return the offset of the first ``marker`` at or after ``start``, or ``size`` if there is none."""
    for chunk_start in range(start, size, READ_BYTES):
        stream.seek(chunk_start)
        if (match_index := stream.read(READ_BYTES + len(marker)).find(marker)) >= 0:
            return chunk_start + match_index
    return size
