"""Parse survey export files (plain or zipped CSV) into DataFrames.

Each file has its own column layout and three header records, and may be corrupt, which Spark's
CSV source cannot handle. Files are therefore loaded as binary rows and parsed with ``mapInArrow``.
"""

from __future__ import annotations

import csv
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthwise.functions.dates import to_utc_ntz
from monthwise.runtime.sizing import repartition_for_parsing

SHEET, ARCHIVE = ".csv", ".zip"

# The first record holds the column names; the next two hold question text and metadata.
HEADER_RECORDS = 3

# Maps each standard response column to its export header. Any other column is read from the
# header with the same name.
HEADERS = {
    "response_id": "ResponseId",
    "start_date": "StartDate",
    "status": "Status",
    "finished": "Finished",
    "duration_seconds": "duration",
    "q1": "Q1",
    "q2": "Q2",
    "q2_6_text": "Q2_6_TEXT",
    "q3": "Q3",
}
CELL_COLUMNS = tuple(HEADERS)
METADATA_COLUMNS = (
    "response_id",
    "start_date",
    "status",
    "finished",
    "duration_seconds",
)
FILE_COLUMNS = ("file_id", "survey", "exported_at")

_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_BATCH_ROWS = 10_000
_VALIDATION_CHUNK_CHARS = 1 << 20

# Only LF and CRLF terminate a record, but the CSV reader also stops at a lone CR. During parsing,
# lone CRs are replaced with an unpaired surrogate, which cannot occur in valid UTF-8.
_LONE_CR = re.compile("\r(?!\n)")
_STAND_IN = "\ud800"


class _UnreadableFileError(Exception):
    """Raised when a file cannot be read. The message is the reason code."""


def _open_text(name: str, content: bytes) -> io.TextIOWrapper:
    if name.endswith(SHEET):
        stream = io.BytesIO(content)
    elif name.endswith(ARCHIVE):
        archive = zipfile.ZipFile(io.BytesIO(content))
        if not archive.infolist():
            raise _UnreadableFileError("empty_archive")
        stream = archive.open(archive.infolist()[0])
    else:
        raise _UnreadableFileError("unknown_suffix")
    return io.TextIOWrapper(stream, encoding="utf-8", newline="\n")


def _read_validated_records(name: str, content: bytes) -> Iterator[list[str]]:
    """Validate that the entire file can be decoded, then return an iterator over its records.

    Large files are read twice rather than buffered, since an archive can be huge once decompressed.
    """
    try:
        with _open_text(name, content) as stream:
            first_chunk = stream.read(_VALIDATION_CHUNK_CHARS)
            while stream.read(_VALIDATION_CHUNK_CHARS):
                pass
    except UnicodeDecodeError as error:
        raise _UnreadableFileError("invalid_utf8") from error
    except _ARCHIVE_ERRORS as error:
        raise _UnreadableFileError("broken_archive") from error
    is_single_chunk = len(first_chunk) < _VALIDATION_CHUNK_CHARS
    stream = (
        io.StringIO(first_chunk, newline="\n")
        if is_single_chunk
        else _open_text(name, content)
    )
    if first_chunk.startswith("\N{BYTE ORDER MARK}"):
        stream.read(1)
    if is_single_chunk and not _LONE_CR.search(first_chunk):
        return csv.reader(stream)
    records = csv.reader(_LONE_CR.sub(_STAND_IN, line) for line in stream)
    return ([cell.replace(_STAND_IN, "\r") for cell in cells] for cells in records)


def _find_header(headers: list[str], column: str) -> int | None:
    """Return the column's index, or None. The duration header varies, so it matches by substring."""
    expected_header = HEADERS.get(column, column)
    for index, header in enumerate(headers):
        if header == expected_header or (
            column == "duration_seconds" and expected_header in header.lower()
        ):
            return index
    return None


def _parse_file_rows(
    name: str, content: bytes, columns: Sequence[str]
) -> Iterator[tuple]:
    """Yield ``(row_no, headers, problem, *cells)`` for each response, then a file summary row."""
    null_cells = [None] * len(columns)
    try:
        records = _read_validated_records(name, content)
    except _UnreadableFileError as error:
        yield (0, [], str(error), *null_cells)
        return
    headers = next(records, [])
    column_indices = [_find_header(headers, column) for column in columns]
    row_no = 0
    for row_no, cells in enumerate(islice(records, HEADER_RECORDS - 1, None), start=1):
        if columns:
            cells += [""] * (len(headers) - len(cells))
            yield (
                row_no,
                None,
                None,
                *[None if i is None else cells[i] for i in column_indices],
            )
    yield (row_no, headers, None, *null_cells)


def _parse_full_records(name: str, content: bytes) -> Iterator[tuple]:
    """Yield one file's :func:`export_records` rows, starting at the ``file_format`` column."""
    file_format = name.rpartition(".")[2]
    null_cells = [None] * len(METADATA_COLUMNS)
    try:
        records = _read_validated_records(name, content)
    except _UnreadableFileError as error:
        yield (file_format, 0, None, None, None, 0, str(error), *null_cells)
        return
    headers = next(records, [])
    padded_records = (
        (cells + [""] * len(headers))[: len(headers)] for cells in records
    )
    question_texts = next(padded_records, None)
    header_metadata = next(padded_records, None)
    metadata_indices = [_find_header(headers, column) for column in METADATA_COLUMNS]
    first_index_by_header = {
        header: i for i, header in reversed(list(enumerate(headers)))
    }
    questions = [
        (
            header
            if header
            and i == first_index_by_header[header]
            and i not in metadata_indices
            else None
        )
        for i, header in enumerate(headers)
    ]
    row_no = 0
    for row_no, cells in enumerate(padded_records, start=1):
        response_metadata = [None if i is None else cells[i] for i in metadata_indices]
        yield (
            file_format,
            row_no,
            questions,
            cells,
            None,
            None,
            None,
            *response_metadata,
        )
    yield (
        file_format,
        0,
        questions,
        question_texts,
        header_metadata,
        row_no,
        None,
        *null_cells,
    )


def _parse_batches(
    batches: Iterator[pa.RecordBatch], file_rows: Callable, fields: pa.Schema
) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        rows = (
            (file_index, *row)
            for file_index, (name, content) in enumerate(
                zip(batch["file_name"], batch["file_bytes"])
            )
            for row in file_rows(name.as_py(), content.as_py())
        )
        while chunk := list(islice(rows, _BATCH_ROWS)):
            file_indices, *column_values = zip(*chunk)
            output_batch = batch.select(FILE_COLUMNS).take(pa.array(file_indices))
            for field, values in zip(fields, column_values):
                output_batch = output_batch.append_column(
                    field.name, pa.array(values, field.type)
                )
            yield output_batch


def _parse_files(
    files: DataFrame, suffix: str | None, file_rows: Callable, fields: StructType
) -> DataFrame:
    """Parse each file with ``file_rows(name, content)`` into ``FILE_COLUMNS`` plus ``fields``."""
    if suffix is not None:
        files = files.where(F.col("file_name").endswith(suffix))
    file_schema = StructType.fromDDL(
        "file_id bigint, survey string, exported_at timestamp_ntz"
    )
    contents = repartition_for_parsing(
        files.select(*FILE_COLUMNS, "file_name", "file_bytes"), "file_id"
    )
    parse = partial(_parse_batches, file_rows=file_rows, fields=to_arrow_schema(fields))
    return contents.mapInArrow(parse, StructType([*file_schema, *fields]))


def column_of(header: str) -> str:
    """Return the response column name for an export header."""
    return next(
        (column for column, known_header in HEADERS.items() if known_header == header),
        header,
    )


def get_response_columns(questions: Sequence[str]) -> list[str]:
    """Return the standard response columns plus one for each additional question header."""
    return list(dict.fromkeys([*CELL_COLUMNS, *map(column_of, questions)]))


def parse_exports(
    files: DataFrame, suffix: str | None = None, columns: Sequence[str] = CELL_COLUMNS
) -> DataFrame:
    """Parse export files into the given response columns, optionally filtering by suffix.

    The result contains both the responses and a summary row per file, so a single pass serves
    :func:`export_responses` and :func:`export_file_summaries`. If ``columns`` is empty, only the
    summaries are returned. Supports both batch and streaming DataFrames.
    """
    fields = StructType.fromDDL("row_no bigint, headers array<string>, problem string")
    for column in columns:
        fields.add(column, "string")
    return _parse_files(
        files, suffix, partial(_parse_file_rows, columns=tuple(columns)), fields
    )


def export_records(files: DataFrame, suffix: str | None = None) -> DataFrame:
    """Parse files with unknown questions into one row per response, with all of its ``cells``.

    ``questions`` holds each cell's header, or null if the header is blank, a duplicate or maps to
    one of ``METADATA_COLUMNS``, which are also returned as named columns. Each file also gets a
    summary row with ``row_no`` 0, holding its second record as ``cells``, its third as
    ``metadata``, its row count as ``data_rows`` and, if it is unreadable, the reason as ``problem``.
    """
    fields = StructType.fromDDL(
        "file_format string, row_no bigint, questions array<string>, cells array<string>, "
        "metadata array<string>, data_rows bigint, problem string"
    )
    for column in METADATA_COLUMNS:
        fields.add(column, "string")
    return _parse_files(files, suffix, _parse_full_records, fields)


def export_responses(parsed: DataFrame) -> DataFrame:
    """Return one row of string cells per response. Blank cells are '' and missing columns null."""
    return parsed.where(F.col("headers").isNull()).drop("headers", "problem")


def export_file_summaries(parsed: DataFrame) -> DataFrame:
    """Return one row per file with its ``headers``, ``data_rows`` and ``problem``, if unreadable."""
    return parsed.where(F.col("headers").isNotNull()).select(
        *FILE_COLUMNS, "headers", F.col("row_no").alias("data_rows"), "problem"
    )


def unreadable_exports(parsed: DataFrame) -> DataFrame:
    """Return the unreadable files in either parser's output, with the reason as ``problem``."""
    return parsed.where(F.col("problem").isNotNull()).select(*FILE_COLUMNS, "problem")


def find_unreadable(files: DataFrame, suffix: str | None = None) -> DataFrame:
    """Return :func:`unreadable_exports` for raw files, without parsing valid UTF-8 CSV files."""
    is_utf8 = F.is_valid_utf8(F.col("file_bytes").cast("string"))
    is_readable_csv = F.col("file_name").endswith(SHEET) & is_utf8
    return unreadable_exports(
        parse_exports(files.where(~is_readable_csv), suffix, columns=())
    )


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read files laid out as ``<folder>/<survey>/<file>`` into a DataFrame of export files."""
    path_parts = F.split("path", "/")
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            F.xxhash64("path").alias("file_id"),
            F.element_at(path_parts, -2).alias("survey"),
            F.element_at(path_parts, -1).alias("file_name"),
            to_utc_ntz("modificationTime").alias("exported_at"),
            F.col("content").alias("file_bytes"),
        )
    )
