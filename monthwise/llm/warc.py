"""Read plain or gzipped WARC files (ISO 28500) into a DataFrame of records."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from monthwise.llm.batches import Batches

_RAW_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_no": pa.int64(),
        "warc_head": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)

_BATCH_BYTES = 4 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})[ \t]*\r?$", re.I | re.M
)

_Record = tuple[str | None, str | None, bytes | None, str | None]


def _read_record(stream: BinaryIO) -> _Record:
    """Read one record from a stream positioned just after its version line."""
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    head_bytes = b"".join(lines)
    warc_head = head_bytes.decode(errors="replace")
    if not (length_match := _CONTENT_LENGTH.search(head_bytes)):
        return warc_head, None, None, "no_length"
    block = stream.read(int(length_match[1]))
    problem = "cut_short" if len(block) < int(length_match[1]) else None
    if not block.startswith(b"HTTP/"):
        return warc_head, None, block, problem
    http_head, *payload = _BLANK_LINE.split(block, maxsplit=1)
    return warc_head, http_head.decode("latin-1"), b"".join(payload), problem


def split_records(content: bytes) -> Iterator[_Record]:
    """Yield each record's WARC headers, HTTP headers, payload and problem, decompressing lazily.

    After unexpected bytes, parsing resumes at the next version line. A decompression error stops
    parsing of the file.
    """
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    in_sync = True
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield (record := _read_record(stream))
                in_sync = record[-1] is None
            elif in_sync and line.strip():
                yield None, None, None, "stray_bytes"
                in_sync = False
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None, None, None, "bad_compression"


def _parse_record_batches(batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record_no, record in enumerate(split_records(content.as_py() or b"")):
                rows.append((path, record_no, *record))
                buffered_bytes += sum(len(part) for part in record if part)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(
                        list(map(list, zip(*rows))), schema=_RAW_RECORD_SCHEMA
                    )
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_RAW_RECORD_SCHEMA)


def get_header_value(head: Column | str, name: str) -> Column:
    """Return the first value of the named header (case-insensitive), or null if absent or empty."""
    value = F.regexp_extract(
        head, rf"(?imd)^{re.escape(name)}:[ \t]*+([^\r\n]*[^\s])", 1
    )
    return F.nullif(value, F.lit(""))


def _unfold_headers(column_name: str) -> Column:
    is_folded = F.col(column_name).contains("\n ") | F.col(column_name).contains("\n\t")
    return F.when(
        is_folded, F.regexp_replace(column_name, r"\r?\n[ \t]+", " ")
    ).otherwise(F.col(column_name))


def parse_warc(files: DataFrame) -> DataFrame:
    """Parse WARC files, given as ``path`` and binary ``content`` columns, into one row per record.

    Each row has the file's ``path`` and the ``record_no`` within it; the ``record_id``,
    ``warc_type``, ``target_uri``, ``captured_at``, ``profile`` and ``truncated`` from the WARC
    header; the ``http_status`` and ``http_head`` for HTTP responses; and the full raw ``payload``.
    Folded header lines are unfolded.

    Corrupt input never raises. It produces a row whose ``problem`` is ``stray_bytes``,
    ``no_length``, ``cut_short`` or ``bad_compression``. Missing or unparsable fields are null. A
    null or empty file has no records, duplicate files produce duplicate records, and other input
    columns are ignored.
    """
    raw_records = files.select("path", "content").mapInArrow(
        _parse_record_batches, from_arrow_schema(_RAW_RECORD_SCHEMA)
    )
    unfolded_records = raw_records.withColumns(
        {name: _unfold_headers(name) for name in ("warc_head", "http_head")}
    )

    def get_warc_field(name: str) -> Column:
        return get_header_value("warc_head", f"WARC-{name}")

    timestamp = F.regexp_extract(
        get_warc_field("Date"), r"^\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)$", 0
    )
    status = F.regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})", 1)
    return unfolded_records.select(
        "path",
        "record_no",
        get_warc_field("Record-ID").alias("record_id"),
        F.lower(get_warc_field("Type")).alias("warc_type"),
        F.btrim(get_warc_field("Target-URI"), F.lit("<>")).alias("target_uri"),
        timestamp.try_cast("timestamp").alias("captured_at"),
        get_warc_field("Profile").alias("profile"),
        get_warc_field("Truncated").alias("truncated"),
        status.try_cast("int").alias("http_status"),
        "http_head",
        "payload",
        "problem",
    )


def read_warc(spark: SparkSession, *paths: str) -> DataFrame:
    """Read WARC records from these paths. Each task loads a whole file, as stored, into memory."""
    return parse_warc(spark.read.format("binaryFile").load(list(paths)))
