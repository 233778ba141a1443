"""Tests for export files: handwritten edge cases and query checks against a reference parser."""

import csv
import gzip
import io
import random
import zipfile
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from monthwise import DateRange, Period
from monthwise.metrics.doubts import explode_mentions
from monthwise.plans import exports as jobs
from monthwise.plans.publishing import Reports
from monthwise.queries import exports, exports_sql, streams
from monthwise.sources.exports import (
    export_file_summaries,
    export_responses,
    parse_exports,
    read_export_folder,
)
from monthwise.sources.stored import StoredTable
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    rows,
    table,
    make_zip_archive,
)

# The export contents in this module are synthetic, and some are deliberately corrupt.
CSV_HEADER_ROWS = 'ResponseId,StartDate,Q1\n"Id","Start","How easy\nwas it?"\nx,x,"{""ImportId"":1}"\n'


def make_export_files(spark, contents):
    records = [
        {
            "file_id": file_id,
            "file_name": name,
            "file_bytes": body.encode() if isinstance(body, str) else body,
        }
        for file_id, (name, body) in enumerate(contents.items())
    ]
    return table(
        spark,
        "survey_export_files",
        records,
        survey="s",
        exported_at=datetime(2026, 3, 9),
    )


def test_each_file_is_parsed_with_its_own_header(spark):
    long_cell = "é" * 300_000
    contents = {
        "a.csv": CSV_HEADER_ROWS + f'r1,,"a,""b""\r\nc",extra\nr2\nr3,x,{long_cell}',
        "b.csv": '\ufeff"Q1",Total DURATION,duration,Q1\r\n\r\n\r\n one ,5,6,two\r\n"cut',
        "c.zip": make_zip_archive(
            ("z.csv", CSV_HEADER_ROWS + "r4,,4\n"),
            ("a.csv", CSV_HEADER_ROWS + "never\n"),
        ),
    }
    actual = export_responses(parse_exports(make_export_files(spark, contents)))
    assert rows(
        actual, "file_id", "row_no", "response_id", "duration_seconds", "q1"
    ) == [
        (0, 1, "r1", None, 'a,"b"\r\nc'),
        (0, 2, "r2", None, ""),
        (0, 3, "r3", None, long_cell),
        (1, 1, None, "5", " one "),
        (1, 2, None, "", "cut"),
        (2, 1, "r4", None, "4"),
    ]


def test_bare_carriage_return_is_preserved_in_cell(spark):
    text = CSV_HEADER_ROWS + 'r1,,one\rtwo\r\nr2,,"a\rb"\n'
    files = make_export_files(
        spark, {"short.csv": text, "long.csv": text + "r3,," + "x" * 2**20}
    )
    actual = export_responses(parse_exports(files)).filter("row_no < 3")
    assert rows(actual, "q1") == [("a\rb",)] * 2 + [("one\rtwo",)] * 2


def test_jobs_accept_extra_question_columns(spark, tmp_path):
    text = "ResponseId,StartDate,Finished,Q4,Q5.1\n\n\nr1,2026-03-02 10:00:00,1,Frete caro,7\n"
    files = make_export_files(
        spark, {"a.csv": text, "a.zip": make_zip_archive(("a.csv", text))}
    )
    spec = {"survey": "s", "sheet_tab": "tab", "doubts_column": "Q4"}
    specs = table(spark, "survey_specs", [spec])
    march = Period(2026, 3)
    extra_cols = ["Q4", "Q5.1"]
    sheet_df = jobs.ingest_sheets(files, f"{tmp_path}/tabs", extra_cols)
    mentions = explode_mentions(
        sheet_df.withColumnRenamed("row_no", "row_seq"), specs, march
    )
    assert rows(mentions, "mention") == [("Frete caro",)]
    assert rows(
        jobs.ingest_archives(files, f"{tmp_path}/zips", extra_cols), "`Q5.1`"
    ) == [("7",)]
    store = jobs.ResponseStore(spark, f"{tmp_path}/latest", extra_cols)
    store.merge(files)
    assert rows(store.responses.read(), "Q4", "`Q5.1`") == [("Frete caro", "7")]
    metrics_df = jobs.report_from_files(
        files, specs, march, Reports(spark, f"{tmp_path}/r"), extra_cols
    )
    assert rows(metrics_df, "mentions") == [(1,)]
    slice_df = jobs.export_slice(
        files, "s", march.days, ["Q5.1"], {}, f"{tmp_path}/slice"
    )
    assert rows(slice_df, "code") == [("7",)]


def test_each_file_is_parsed_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(content):
        read_count.add(1)
        return content

    text = CSV_HEADER_ROWS + "r1,2026-03-02 10:00:00,4\n"
    files = make_export_files(
        spark, {"a.csv": text, "a.zip": make_zip_archive(("a.csv", text))}
    )
    files = files.withColumn("file_bytes", F.udf(count_read, "binary")("file_bytes"))
    specs = table(spark, "survey_specs", [{"survey": "s", "sheet_tab": "tab"}])
    jobs.ingest_archives(files, f"{tmp_path}/zips")
    jobs.report_from_files(
        files, specs, Period(2026, 3), Reports(spark, f"{tmp_path}/reports")
    )
    assert read_count.value == 2


def test_unreadable_files_are_reported_and_produce_no_rows(spark, tmp_path):
    valid_csv = CSV_HEADER_ROWS + "r1,,a\n" * 200_000
    valid_zip = make_zip_archive(("a.csv", valid_csv), method=zipfile.ZIP_STORED)
    cases = {
        "late_damage.csv": (valid_csv.encode() + b"\xff", 0, "invalid_utf8"),
        "half_a_mark.csv": (b"\xef\xbb", 0, "invalid_utf8"),
        "latin.zip": (
            make_zip_archive(("a.csv", b"Q1\n\n\n\xe9\n")),
            0,
            "invalid_utf8",
        ),
        "cut.zip": (valid_zip[:-30], 0, "broken_archive"),
        "bad_checksum.zip": (valid_zip.replace(b"r1", b"r2", 1), 0, "broken_archive"),
        "nothing.zip": (b"", 0, "broken_archive"),
        "memberless.zip": (make_zip_archive(), 0, "empty_archive"),
        "shouting.CSV": (valid_csv, 0, "unknown_suffix"),
        "empty.csv": (b"", 0, None),
        "headers.csv": (CSV_HEADER_ROWS, 0, None),
        "good.zip": (valid_zip, 200_000, None),
    }
    files = make_export_files(spark, {name: case[0] for name, case in cases.items()})
    summaries = export_file_summaries(parse_exports(files))
    expected = [(file_id, *case[1:]) for file_id, case in enumerate(cases.values())]
    assert rows(summaries, "file_id", "data_rows", "problem") == expected

    assert (
        jobs.ingest_archives(files, str(tmp_path)).select("row_no").distinct().count()
        == 200_000
    )
    unreadable_df = StoredTable(spark, f"{tmp_path}/unreadable").read()
    assert rows(unreadable_df, "file_id") == [(2,), (3,), (4,), (5,), (6,)]


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_corrupt_archives_do_not_fail_the_job(spark, method):
    archive = make_zip_archive(("a.csv", CSV_HEADER_ROWS + "r1,,a\n"), method=method)
    rng = random.Random(3)
    corrupted = {
        f"{offset}-{trial}.zip": archive[:offset]
        + rng.randbytes(1)
        + archive[offset + 1 :]
        for offset in range(len(archive))
        for trial in range(4)
    }
    assert export_file_summaries(
        parse_exports(make_export_files(spark, corrupted))
    ).count() == len(corrupted)


def test_reads_export_files_from_folder(spark, tmp_path):
    (tmp_path / "checkout").mkdir()
    (tmp_path / "checkout" / "march.csv").write_text(CSV_HEADER_ROWS + "r1,,a\n")
    actual = export_responses(parse_exports(read_export_folder(spark, str(tmp_path))))
    assert rows(actual.filter("exported_at IS NOT NULL"), "survey", "q1") == [
        ("checkout", "a")
    ]


def test_export_slice_round_trips_through_gzip_csv(spark, tmp_path):
    text = (
        CSV_HEADER_ROWS
        + 'r1,2026-03-02 10:00:00,4\nr2,02/03/2026 11:00:00," ""4"",\n"\nr3,never,4\n'
    )
    files = make_export_files(spark, {"a.zip": make_zip_archive(("a.csv", text))})
    date_range = DateRange(date(2026, 3, 2), date(2026, 3, 2))
    output_dir = tmp_path / "slice"
    jobs.export_slice(
        files, "s", date_range, ["Q1"], {"Q1": {"4": "easy"}}, str(output_dir)
    )
    written_rows = [
        (row["response_id"], row["code"], row["label"])
        for path in output_dir.glob("*.csv.gz")
        for row in csv.DictReader(
            io.StringIO(gzip.decompress(path.read_bytes()).decode())
        )
    ]
    assert sorted(written_rows) == [("r1", "4", "easy"), ("r2", ' "4",\n', "")]
    with pytest.raises(ValueError, match="export headers"):
        jobs.export_slice(files, "s", date_range, [], {}, str(output_dir))


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    contents = {
        "old.csv": CSV_HEADER_ROWS + "r1,,old\nr2,,kept\n,,lost\n",
        "new.csv": CSV_HEADER_ROWS + "r1,,x\nr1\n",
    }
    files = make_export_files(spark, contents)
    store = jobs.ResponseStore(spark, str(tmp_path))
    for file_id in (1, 0, 0):
        store.merge(files.filter(f"file_id = {file_id}"))
    assert rows(store.responses.read(), "response_id", "q1") == [
        ("r1", ""),
        ("r2", "kept"),
    ]
    assert rows(store.without_id.read(), "q1") == [("lost",)]


def test_report_from_files_skips_only_inapplicable_filters(spark, tmp_path):
    contents = {
        "no_flags.csv": "StartDate,Q1\n\n\n2026-03-02 10:00:00,Fácil\n",
        "blank_flag.csv": "StartDate,Q1,Finished\n\n\n2026-03-02 10:00:00,Fácil\n",
        "undated.csv": "Q1,Finished\n\n\nFácil,True\n",
        "latin.csv": b"\xe9",
    }
    specs = table(spark, "survey_specs", [{"survey": "s", "sheet_tab": "tab"}])
    store = Reports(spark, str(tmp_path))
    march = Period(2026, 3)
    metrics_df = jobs.report_from_files(
        make_export_files(spark, contents), specs, march, store
    )
    assert rows(metrics_df) == [("s", 1, 1, 0, 0, None, 0)]
    skipped_df = store.read(march, "skipped_files")
    assert rows(skipped_df, "file_id", "problem") == [
        (2, "no_start_date"),
        (3, "invalid_utf8"),
    ]


def split_records(text):
    records = []
    cells = [""]
    in_quotes = False
    prev_char = ""
    for char in text:
        if char == '"':
            if not in_quotes and prev_char == '"':
                cells[-1] += '"'
            in_quotes = not in_quotes
        elif in_quotes or char not in ",\r\n":
            cells[-1] += char
        elif char == ",":
            cells.append("")
        elif char == "\n":
            records.append(cells)
            cells = [""]
        prev_char = char
    return records if cells == [""] else [*records, cells]


HEADERS = [
    "ResponseId",
    "StartDate",
    "Status",
    "Finished",
    "duration",
    "Q1",
    "Q2",
    "Q2_6_TEXT",
    "Q3",
]
RESPONSE_COLUMNS = (
    "response_id start_date status finished duration_seconds q1 q2 q2_6_text q3".split()
)


@pytest.fixture(scope="module", params=["large_sample", "messy"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def parsed_by_hand(source):
    """Return a DuckDB connection loaded with the reference parser's output.

    ``cells`` holds the parsed rows, ``outlines`` the per-file summaries, and
    ``survey_responses`` the rows from the CSV sheet exports.
    """
    connection = connect_duckdb(source)
    parsed_rows, summaries = [], []
    files = connection.sql(
        "SELECT file_id, survey, file_name, file_bytes FROM survey_export_files"
    )
    for file_id, survey, name, content in files.fetchall():
        try:
            if name.endswith(".zip"):
                archive = zipfile.ZipFile(io.BytesIO(content))
                content = archive.read(archive.namelist()[0])
            records, readable = split_records(content.decode("utf-8-sig")), True
        except (zipfile.BadZipFile, IndexError, UnicodeDecodeError):
            records, readable = [], False
        headers = records[0] if records else []
        summaries.append({"file_id": file_id, "readable": readable, "headers": headers})
        columns = [
            "duration" if "duration" in header.lower() else header for header in headers
        ]
        for row_no, record in enumerate(records[3:], start=1):
            by_header = dict.fromkeys(columns, "") | dict(zip(columns, record))
            metadata = {
                "file_id": file_id,
                "row_no": row_no,
                "survey": survey,
                "suffix": name[-3:],
            }
            parsed_rows.append(
                metadata | dict(zip(RESPONSE_COLUMNS, map(by_header.get, HEADERS)))
            )
    connection.register("cells", pa.Table.from_pylist(parsed_rows))
    connection.register("outlines", pa.Table.from_pylist(summaries))
    connection.execute("""CREATE OR REPLACE TEMP TABLE survey_responses AS
           SELECT row_number() OVER () AS row_seq, * REPLACE (coalesce(finished, '1') AS finished)
           FROM cells WHERE suffix = 'csv'""")
    return connection


EXPECTED_SQL = {
    exports.survey_sheet_ingest: exports_sql.SHEET_RESPONSES,
    exports.survey_archive_ingest: exports_sql.ARCHIVE_RESPONSES,
    exports.survey_export_slice: exports_sql.EXPORT_SLICE,
    exports.survey_export_upsert: exports_sql.LATEST_RESPONSES,
    exports.survey_report_from_files: exports_sql.SURVEY_FIGURES,
    exports.ces_trend_from_codes: exports_sql.CODED_EFFORT_TREND,
    exports.survey_layout_audit: exports_sql.EXPORT_LAYOUTS,
    streams.stream_survey_files: exports_sql.FILE_TOTALS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_queries_match_reference_parser(spark, source, parsed_by_hand, query):
    assert_matches_sql(query(spark, source), EXPECTED_SQL[query], parsed_by_hand)
