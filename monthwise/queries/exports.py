"""Queries on downloaded survey export files. ``questions`` lists additional headers to read."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.scores import EFFORT_SCALE
from monthwise.metrics import surveys
from monthwise.metrics.answers import FLAG_COLUMNS
from monthwise.metrics.audits import validate_export_layouts
from monthwise.metrics.responses import (
    RESPONSE_METADATA_COLUMNS,
    get_columns_by_role,
    cast_response_types,
)
from monthwise.period import Period
from monthwise.plans import exports as jobs
from monthwise.plans.publishing import Reports
from monthwise.queries.settings import (
    ANSWER_LABELS,
    AWARENESS_SURVEY,
    REPORT_MONTH,
    resolve_output_folder,
)
from monthwise.sources.exports import (
    ARCHIVE,
    get_response_columns,
    export_file_summaries,
    export_responses,
    parse_exports,
)
from monthwise.sources.tables import read_table, read_tables

FILES = "survey_export_files"
SPECS = "survey_specs"


def survey_sheet_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    questions: Sequence[str] = (),
) -> DataFrame:
    """Ingest the CSV tabs into one string-typed response table, using each file's own header."""
    folder = resolve_output_folder(spark, output, "sheet-responses")
    return jobs.ingest_sheets(read_table(spark, source, FILES), folder, questions)


def survey_archive_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    questions: Sequence[str] = (),
) -> DataFrame:
    """Ingest the zipped exports into one typed response table, quarantining corrupt files."""
    folder = resolve_output_folder(spark, output, "archive-responses")
    return jobs.ingest_archives(read_table(spark, source, FILES), folder, questions)


def survey_answers_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest all questions from all exports into one answers table, regardless of header."""
    folder = resolve_output_folder(spark, output, "survey-answers")
    answers = jobs.ingest_answers(*read_tables(spark, source, FILES, SPECS), folder)
    return answers.drop("question_no", *FLAG_COLUMNS)


def survey_codebook(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List every exported question with its text, answer type and observed codes."""
    folder = resolve_output_folder(spark, output, "survey-codebook")
    return jobs.store_codebook(read_table(spark, source, FILES), folder)


def survey_export_slice(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Export the month's answers to the awareness survey's coded questions, with their labels."""
    return jobs.export_slice(
        read_table(spark, source, FILES),
        AWARENESS_SURVEY,
        period.days,
        list(ANSWER_LABELS),
        ANSWER_LABELS,
        resolve_output_folder(spark, output, "survey-slice"),
    )


def survey_export_upsert(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Upsert overlapping exports into one table, keeping the latest version of each response.

    The first batch contains files exported more than a week before the month's last day. The
    second contains the remaining files and is merged twice to simulate a retry.
    """
    files = read_table(spark, source, FILES)
    store = jobs.ResponseStore(
        spark, resolve_output_folder(spark, output, "latest-responses")
    )
    is_early = F.col("exported_at") < period.end - timedelta(weeks=1)
    for batch_filter in (is_early, ~is_early, ~is_early):
        store.merge(files.filter(batch_filter))
    return store.responses.read()


def survey_report_from_files(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    output: str | None = None,
    questions: Sequence[str] = (),
) -> DataFrame:
    """Publish each survey's effort, duration and doubt metrics directly from the CSV tabs."""
    files, specs = read_tables(spark, source, FILES, SPECS)
    report_store = Reports(spark, resolve_output_folder(spark, output, "survey-report"))
    return jobs.report_from_files(files, specs, period, report_store, questions)


def ces_trend_from_codes(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    scale: Mapping[str, Sequence[int]] = EFFORT_SCALE,
    questions: Sequence[str] = (),
) -> DataFrame:
    """Compute the Customer Effort Score trend from numeric answer codes in the zipped exports."""
    files, specs = read_tables(spark, source, FILES, SPECS)
    columns = get_response_columns(questions)
    required_columns = {
        *RESPONSE_METADATA_COLUMNS,
        *get_columns_by_role(specs, ["effort"], columns)["effort"],
    }
    parsed_exports = parse_exports(
        files, ARCHIVE, [name for name in columns if name in required_columns]
    )
    typed_responses = cast_response_types(export_responses(parsed_exports))
    return surveys.ces_trend_from_codes(typed_responses, specs, period, scale=scale)


def survey_layout_audit(spark: SparkSession, source: str) -> DataFrame:
    """Validate that each export file is readable and has its survey's required columns."""
    files, specs = read_tables(spark, source, FILES, SPECS)
    return validate_export_layouts(
        export_file_summaries(parse_exports(files, columns=())), specs
    )
