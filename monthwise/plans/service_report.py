"""Build survey cards directly from the service's archives, resolving columns by question id.

The third record of an export gives each column's question id as ``ImportId``. These ids stay stable
when headers are renamed or reordered in the service.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.dates import parse_timestamp
from monthwise.functions.documents import parse_strict_json, variant_string_value
from monthwise.functions.numbers import percent
from monthwise.functions.scores import (
    CLASSIFIED_COUNTS,
    effort_class_on_scale,
    effort_counts,
)
from monthwise.functions.text import strip_if_longer_than
from monthwise.metrics.answers import is_valid_response
from monthwise.metrics.doubts import SHORT_TEXT
from monthwise.metrics.responses import started_within
from monthwise.operators.joins import lookup
from monthwise.operators.presentation import union_tables
from monthwise.period import Period
from monthwise.plans.publishing import Reports
from monthwise.runtime.folders import Workspace
from monthwise.runtime.sizing import broadcast_if_small
from monthwise.sources.exports import ARCHIVE, export_records

COVERAGE = "question_coverage"

_ROLES = ("effort", "doubts", "awareness")
_QUESTION_KEY = ["survey", "role"]


def _build_role_questions(config: DataFrame, awareness_survey: str) -> DataFrame:
    """Unpivot the configuration to one row per survey and expected question role."""
    role_structs = [
        F.struct(
            F.lit(role).alias("role"), F.col(f"{role}_question").alias("question_id")
        )
        for role in _ROLES
    ]
    questions = config.select(
        "survey", "status", "effort_scale", F.inline(F.array(*role_structs))
    )
    return questions.filter(
        (F.col("role") != "awareness") | (F.col("survey") == awareness_survey)
    )


def _columns(file_summaries: DataFrame, questions: DataFrame) -> DataFrame:
    """Find the 1-based index (``place``) of each question's first column per file, or null."""

    def parse_import_id(cell: Column) -> Column:
        return variant_string_value(
            parse_strict_json(cell, "struct<ImportId: variant>")["ImportId"]
        )

    position = F.nullif(
        F.array_position("import_ids", F.col("question_id")), F.lit(0)
    ).cast("int")
    return (
        file_summaries.filter(F.col("data_rows") > 0)
        .select(
            "file_id",
            "survey",
            F.transform("metadata", parse_import_id).alias("import_ids"),
        )
        .join(broadcast_if_small(questions), "survey")
        .select(
            "file_id",
            *_QUESTION_KEY,
            "question_id",
            "effort_scale",
            position.alias("place"),
        )
    )


def _extract_role_answers(
    records: DataFrame, columns: DataFrame, period: Period
) -> DataFrame:
    """Return the month's valid responses once per role, with a ``usable`` answer or effort class."""
    role = F.col("role")
    answer = F.try_element_at("cells", "place")
    usable_answer = (
        F.when(role == "effort", effort_class_on_scale(answer, F.col("effort_scale")))
        .when(role == "doubts", strip_if_longer_than(answer, SHORT_TEXT))
        .otherwise(strip_if_longer_than(answer, 0))
    )
    month_responses = (
        records.withColumn("started_at", parse_timestamp("start_date"))
        .filter(is_valid_response() & started_within(period.days))
        .select("file_id", "row_no", "cells")
    )
    joined = lookup(month_responses, columns, ["file_id"])
    return joined.select(
        *_QUESTION_KEY, "file_id", "row_no", "place", usable_answer.alias("usable")
    )


def _compute_coverage(questions: DataFrame, answers: DataFrame) -> DataFrame:
    count_exprs = {
        "responses": F.count("*"),
        "asked": F.count("place"),
        "usable": F.count("usable"),
    }
    answer_counts = answers.groupBy(*_QUESTION_KEY).agg(
        *effort_counts("usable"),
        *[expr.alias(name) for name, expr in count_exprs.items()],
    )
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("responses") == 0, "no_responses")
        .when(F.col("asked") == 0, "question_missing")
        .when(F.col("usable") == 0, "no_valid_answers")
        .otherwise("ok")
    )
    coverage = questions.join(answer_counts, _QUESTION_KEY, "left").fillna(
        0, list(count_exprs)
    )
    return coverage.withColumn("status", status)


def _build_cards(coverage: DataFrame, answers: DataFrame) -> dict[str, DataFrame]:
    """Build the three cards. A survey without results gets one status row on each, saying why."""
    role = F.col("role")
    is_ok = F.col("status") == "ok"

    def get_usable_answers(role_name: str) -> DataFrame:
        return answers.filter((role == role_name) & F.col("usable").isNotNull())

    def with_status_rows(role_name: str, df: DataFrame) -> DataFrame:
        status_rows = coverage.filter((role == role_name) & ~is_ok).select(
            "survey", "status"
        )
        return union_tables([df.withColumn("status", F.lit("ok")), status_rows])

    pct_cols = [
        percent(name, "usable", half_even=True).alias(f"pct_{name}")
        for name in CLASSIFIED_COUNTS
    ]
    classified_count = F.col("usable").alias("responses")
    doubts = get_usable_answers("doubts").select(
        "survey", "file_id", "row_no", F.col("usable").alias("mention")
    )
    awareness_groups = get_usable_answers("awareness").groupBy(
        "survey", F.col("usable").alias("answer")
    )
    return {
        "effort": coverage.filter(role == "effort").select(
            "survey", *pct_cols, classified_count, "status"
        ),
        "doubts": with_status_rows("doubts", doubts),
        "awareness": with_status_rows(
            "awareness", awareness_groups.agg(F.count("*").alias("responses"))
        ),
    }


def report_from_service(
    files: DataFrame,
    config: DataFrame,
    awareness_survey: str,
    period: Period,
    reports: Reports,
) -> DataFrame:
    """Publish a month's ``effort``, ``doubts`` and ``awareness`` cards from zipped exports.

    ``config`` is the table stored by ``plans.service.configure_surveys``, optionally with manual
    corrections. Archives that are unreadable or lack a configured question are listed in
    ``file_problems``. Returns, per survey and role, the number of responses, how many of them
    were asked the question, and how many gave a usable answer.
    """
    with Workspace() as workspace:
        records = workspace.store(export_records(files, ARCHIVE))
        file_summaries = records.filter(F.col("row_no") == 0)
        questions = _build_role_questions(config, awareness_survey)
        columns = workspace.store(_columns(file_summaries, questions))
        answers = workspace.store(_extract_role_answers(records, columns, period))
        coverage = workspace.store(_compute_coverage(questions, answers))

        unmatched = columns.filter(
            F.col("question_id").isNotNull() & F.col("place").isNull()
        )
        missing_questions = unmatched.withColumn("problem", F.lit("question_missing"))
        problems = union_tables(
            [missing_questions, file_summaries.filter(F.col("problem").isNotNull())]
        )
        pct_easy = F.when(
            F.col("role") == "effort", F.try_divide(100 * F.col("easy"), "usable")
        )
        coverage_cols = [
            "question_id",
            "responses",
            "asked",
            "usable",
            pct_easy.alias("pct_easy"),
        ]
        appendices = {
            "file_problems": problems.select(
                "file_id", *_QUESTION_KEY, "question_id", "problem"
            ),
            COVERAGE: coverage.select(*_QUESTION_KEY, *coverage_cols, "status"),
        }
        reports.publish(period, _build_cards(coverage, answers) | appendices)
    return reports.read(period, COVERAGE)
