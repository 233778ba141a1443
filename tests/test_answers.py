"""Tests for long-format answers, the codebook and cards by question ID, using synthetic exports."""

import io
import json
import zipfile
from collections import Counter, defaultdict

from monthwise import Period
from monthwise.metrics.answers import build_card_inputs
from monthwise.metrics.doubts import doubt_themes
from monthwise.metrics.surveys import ces_trend
from monthwise.plans.exports import ingest_answers
from monthwise.plans.publishing import Reports
from monthwise.queries import exports, service
from monthwise.sources.stored import StoredTable
from monthwise.sources.tables import literal_table
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    rows,
    table,
    make_zip_archive,
)
from tests.test_exports import make_export_files, split_records

MARCH = Period(2026, 3)
METADATA_HEADERS = ("", "StartDate", "Status", "Finished", "ResponseId")


def reference_parse_files(source):
    """Yield each readable export that has responses, oldest first, with records as padded lists."""
    query = "SELECT * EXCLUDE (exported_at) FROM survey_export_files ORDER BY exported_at, 1"
    for file_id, survey, file_name, content in (
        connect_duckdb(source).sql(query).fetchall()
    ):
        try:
            if file_name.endswith(".zip"):
                archive = zipfile.ZipFile(io.BytesIO(content))
                content = archive.read(archive.namelist()[0])
            records = split_records(content.decode("utf-8-sig"))
        except (zipfile.BadZipFile, IndexError, UnicodeDecodeError):
            continue
        if len(records) > 3:
            yield file_id, survey, file_name[-3:], [
                cells + [""] * len(records[0]) for cells in records
            ]


def get_question_indexes(headers):
    duration_header = next(
        (header for header in headers if "duration" in header.lower()), ""
    )
    return {
        header: headers.index(header)
        for header in set(headers) - {duration_header, *METADATA_HEADERS}
    }


def test_ingests_every_answer_from_messy_files(spark, messy, as_if_large):
    columns = (
        "coalesce(effort_column, 'q1'), doubts_column, other_column, awareness_column"
    )
    spec_rows = (
        connect_duckdb(messy)
        .sql(f"SELECT survey, [{columns}] FROM survey_specs")
        .fetchall()
    )
    roles = {
        (survey, name.upper()): role
        for survey, names in spec_rows
        for role, name in reversed(
            list(zip(("effort", "doubts", "other", "awareness"), names))
        )
        if name
    }
    expected = [
        (
            file_id,
            row_no,
            survey,
            response_id,
            header,
            cells[index],
            roles.get((survey, header)),
        )
        for file_id, survey, _, (headers, _, _, *records) in reference_parse_files(
            messy
        )
        for row_no, cells in enumerate(records, start=1)
        for response_id in [dict(zip(headers, cells)).get("ResponseId")]
        for header, index in get_question_indexes(headers).items()
    ]
    result_df = exports.survey_answers_ingest(spark, messy)
    assert_same_rows(result_df.drop("started_at").collect(), expected)


def test_cards_support_any_configured_question_column(spark, tmp_path):
    csv_header = "StartDate,Q4,,Q4,a.b`c,Duration,duration of stay,Finished\n\n\n"
    body = "2026-03-09 10:00:00,Fácil,x,Difícil,muitas taxas,30,2,1\n\n"
    body += "2026-03-09 11:00:00,Difícil,,,,,,0\n"
    contents = {
        "a.csv": csv_header + body,
        "b.zip": make_zip_archive(
            ("b.csv", "q4,StartDate\n\n\nDifícil,10/03/2026 08:00:00")
        ),
        "c.txt": csv_header + body,
        "d.csv": b"\xff",
    }
    spec = {
        "survey": "s",
        "sheet_tab": "tab",
        "effort_column": "Q4",
        "doubts_column": "A.B`C",
    }
    specs_df = table(spark, "survey_specs", [spec], display_order=1)
    answers_df = ingest_answers(
        make_export_files(spark, contents), specs_df, str(tmp_path)
    )

    assert rows(
        answers_df.filter("file_id = 0 AND row_no = 1"), "question", "answer", "role"
    ) == [
        ("Q4", "Fácil", "effort"),
        ("a.b`c", "muitas taxas", "doubts"),
        ("duration of stay", "2", None),
    ]
    assert (
        rows(answers_df.filter("row_no = 2"), "answer", "started_at")
        == [("", None)] * 3
    )
    unreadable = rows(
        StoredTable(spark, f"{tmp_path}/unreadable").read(), "file_id", "problem"
    )
    assert unreadable == [(2, "unknown_suffix"), (3, "invalid_utf8")]

    inputs = build_card_inputs(answers_df, specs_df)
    assert rows(ces_trend(*inputs, MARCH)) == [
        ("s", "2026-03", "mar", 50.0, None, 50.0, 2)
    ]
    assert rows(doubt_themes(*inputs, MARCH, {"fees": ["taxa"]})) == [
        ("s", "fees", 1, 100.0, "ok")
    ]


def test_codebook_matches_reference_parser(spark, sample):
    answer_counts = defaultdict(Counter)
    question_texts = {}
    file_counts = Counter()
    for _, survey, suffix, (headers, texts, _, *records) in reference_parse_files(
        sample
    ):
        for header, index in get_question_indexes(headers).items():
            key = survey, suffix, header
            question_texts[key], file_counts[key] = texts[index], file_counts[key] + 1
            answer_counts[key].update(
                filter(None, (cells[index].strip() for cells in records))
            )

    def build_expected_row(key, counts):
        top_answer = min(
            counts, key=lambda answer: (-counts[answer], answer), default=None
        )
        code_counts = ",".join(
            f"{code}:{counts[code]}" for code in "0123456789" if code in counts
        )
        return (
            *key,
            question_texts[key],
            file_counts[key],
            counts.total(),
            len(counts),
            top_answer,
            code_counts,
        )

    actual = exports.survey_codebook(spark, sample).collect()
    expected = [
        build_expected_row(key, counts) for key, counts in answer_counts.items()
    ]
    assert_same_rows([(*row[:8], row.code_counts) for row in actual], expected)
    kinds = {row[:3]: row.kind for row in actual if row.survey == "plan_offers"}
    assert [
        kinds["plan_offers", file_format, "Q1"] for file_format in ("csv", "zip")
    ] == ["effort_label", "code"]


def test_discovered_question_counts_match_reference_parser(spark, sample):
    def parse_import_id(cell):
        return json.loads(cell).get("ImportId", "") if cell.endswith("}") else ""

    validators_by_role = {
        "effort": {*"12345"}.__contains__,
        "doubts": lambda answer: len(answer) > 5,
        "awareness": bool,
    }
    valid_responses = exports.survey_archive_ingest(spark, sample).filter(
        "is_finished IS NOT false AND is_preview IS NOT true "
        "AND started_at BETWEEN '2026-03-01' AND '2026-03-31 23:59:59'"
    )
    valid_responses, files = set(rows(valid_responses, "file_id", "row_no")), list(
        reference_parse_files(sample)
    )
    actual = service.survey_report_from_service(spark, sample).collect()
    assert {row.status for row in actual} > {"ok"}
    for row in actual:
        answers = [
            (
                cells[import_ids.index(row.question_id)].strip()
                if row.question_id in import_ids
                else None
            )
            for file_id, survey, _, (_, _, metadata, *records) in files
            for import_ids in [list(map(parse_import_id, metadata))]
            for row_no, cells in enumerate(records, start=1)
            if survey == row.survey and (file_id, row_no) in valid_responses
        ]
        non_null_answers = [answer for answer in answers if answer is not None]
        assert row[3:6] == (
            len(answers),
            len(non_null_answers),
            sum(map(validators_by_role[row.role], non_null_answers)),
        )


def test_config_override_matches_questions_by_id_regardless_of_header(spark, tmp_path):
    metadata_row = ',"{""ImportId"":""QID7""} x","{""ImportId"":""QID7""}","{""ImportId"":""QID8""}"'
    body = "2026-03-09 10:00:00,1, 5 ,uma dúvida\n2026-03-09 10:00:00,5,2,curta\n"
    contents = {
        "a.zip": make_zip_archive(
            ("a.csv", f"StartDate,Q1,,Q1\n\n{metadata_row}\n{body}")
        ),
        "b.zip": b"no",
    }
    scale = {"easy": [4, 5], "neutral": [3], "difficult": [1, 2]}
    config_df = literal_table(
        spark,
        [
            ("s", "ok", "QID7", "QID9", None, scale),
            ("gone", "not_found", None, None, None, scale),
        ],
        "survey string, status string, effort_question string, doubts_question string, "
        "awareness_question string, "
        "effort_scale struct<easy: array<int>, neutral: array<int>, difficult: array<int>>",
    )
    source = {"survey_export_files": make_export_files(spark, contents)}
    service.survey_report_from_service(spark, source, MARCH, str(tmp_path), config_df)

    def read_published(name, *columns):
        return rows(Reports(spark, str(tmp_path)).read(MARCH, name), *columns)

    effort = read_published("effort", "survey", "pct_easy", "responses", "status")
    assert effort == [("gone", None, 0, "not_found"), ("s", 50.0, 2, "ok")]
    assert read_published("doubts", "status") == [("not_found",), ("question_missing",)]
    problems = read_published("file_problems", "file_id", "question_id", "problem")
    assert problems == [(0, "QID9", "question_missing"), (1, None, "broken_archive")]
