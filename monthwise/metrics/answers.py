"""Survey answers in long format: one row per response and question, for any export schema."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.dates import parse_timestamp
from monthwise.functions.scores import UNCLASSIFIED, effort_class
from monthwise.functions.text import parse_single_digit, strip_text
from monthwise.metrics.responses import (
    ANSWER_PREFIX,
    ROLES,
    CleanedResponses,
    is_finished,
    is_preview,
    get_role_column,
    started_within,
)
from monthwise.period import DateRange
from monthwise.runtime.sizing import broadcast_if_small

FLAG_COLUMNS = ("status", "finished", "duration_seconds")


def is_valid_response() -> Column:
    """Check that a response is finished and not a preview. A missing flag passes its check."""
    return F.coalesce(is_finished(), F.lit(True)) & ~F.coalesce(
        is_preview(), F.lit(False)
    )


def _ascii_lower(column: Column | str) -> Column:
    return F.translate(column, ascii_uppercase, ascii_lowercase)


def _explode_questions(records: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode records to one row per question, with ``question_no``, ``question``, ``answer``."""
    return (
        records.select(*keep_cols, "cells", "questions")
        .select("*", F.posexplode("questions").alias("question_no", "question"))
        .filter(F.col("question").isNotNull())
        .withColumn("answer", F.get("cells", "question_no"))
        .drop("cells", "questions")
    )


def unpivot_answers(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Unpivot ``sources.exports.export_records`` to one row per answer, tagged with its ``role``.

    The role is the first one whose configured column matches the question's header, ignoring
    ASCII case. Unfinished, preview and duplicate responses are retained, along with their flags.
    """
    role_cols = {role: F.col(f"{role}_column") for role in ROLES} | {
        "effort": get_role_column("effort")
    }
    role_lookup = specs.select(
        "survey", *[_ascii_lower(col).alias(role) for role, col in role_cols.items()]
    )
    matched_role = F.coalesce(
        *[F.when(F.col(role) == _ascii_lower("question"), role) for role in ROLES]
    )
    id_cols = ["file_id", "row_no", "survey", "response_id"]
    started_at = parse_timestamp("start_date").alias("started_at")
    return (
        _explode_questions(
            records.filter(F.col("row_no") > 0), *id_cols, started_at, *FLAG_COLUMNS
        )
        .join(broadcast_if_small(role_lookup), "survey", "left")
        .withColumn("role", matched_role)
        .select(
            *id_cols,
            "started_at",
            "question",
            "answer",
            "role",
            "question_no",
            *FLAG_COLUMNS,
        )
    )


def build_card_inputs(
    answers: DataFrame, specs: DataFrame
) -> tuple[CleanedResponses, DataFrame]:
    """Convert stored :func:`unpivot_answers` output to the responses and specs for survey cards.

    The configuration can reference any stored question, ignoring ASCII case, and may have changed
    since the answers were stored. If several headers in a file match, the first is used.
    """
    role_lookup = specs.select(
        "survey", *[_ascii_lower(get_role_column(role)).alias(role) for role in ROLES]
    )

    def get_first_answer(role: str) -> Column:
        position = F.when(_ascii_lower("question") == F.col(role), F.col("question_no"))
        return F.min_by("answer", position).alias(ANSWER_PREFIX + role)

    def get_responses(days: DateRange | None) -> DataFrame:
        in_range = (
            F.col("started_at").isNotNull() if days is None else started_within(days)
        )
        return (
            answers.filter(in_range & is_valid_response())
            .join(broadcast_if_small(role_lookup), "survey")
            .groupBy(
                "file_id",
                "row_no",
                "survey",
                "response_id",
                "started_at",
                "duration_seconds",
            )
            .agg(*map(get_first_answer, ROLES))
        )

    role_cols = {
        f"{role}_column": F.when(get_role_column(role).isNotNull(), role)
        for role in ROLES
    }
    return CleanedResponses(get_responses), specs.withColumns(role_cols)


def build_codebook(records: DataFrame) -> DataFrame:
    """Return the question text and answer statistics per survey, file format and question.

    The text comes from the latest export with responses. Answers are trimmed, and blank ones are
    ignored. A question's ``kind`` is ``code`` or ``effort_label`` if most of its answers are of
    that kind. Answers are pre-aggregated, so each distinct value is classified once.
    """
    group_cols = ["survey", "file_format", "question"]
    answer = F.col("answer")
    frequency = F.col("times")
    # Row 0 of each file holds the question text instead of answers.
    is_header = F.col("row_no") == 0
    non_empty_exports = records.filter(~is_header | (F.col("data_rows") > 0))
    question_text = F.when(is_header, F.struct("exported_at", "file_id", answer))
    cleaned_answer = F.when(~is_header, F.nullif(strip_text(answer), F.lit(""))).alias(
        "answer"
    )

    def count_answers_if(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency).otherwise(0))

    is_code = parse_single_digit(answer).isNotNull()
    n_answers = F.col("answers")
    code_counts = F.sort_array(
        F.collect_list(F.when(is_code, F.concat_ws(":", answer, frequency)))
    )
    most_frequent = F.min(F.when(answer.isNotNull(), F.struct(-frequency, answer)))
    kind = (
        F.when(n_answers == 0, "empty")
        .when(2 * F.col("codes") > n_answers, "code")
        .when(2 * F.col("effort_labels") > n_answers, "effort_label")
        .otherwise("other")
    )
    return (
        _explode_questions(
            non_empty_exports,
            "survey",
            "file_format",
            "exported_at",
            "file_id",
            "row_no",
        )
        .groupBy(*group_cols, cleaned_answer)
        .agg(
            F.count("*").alias("times"),
            F.count_if(is_header).alias("files"),
            F.max(question_text).alias("wording"),
        )
        .withColumn("is_label", effort_class(answer) != UNCLASSIFIED)
        .groupBy(*group_cols)
        .agg(
            F.max("wording")["answer"].alias("question_text"),
            F.sum("files").alias("files"),
            count_answers_if(answer.isNotNull()).alias("answers"),
            F.count(answer).alias("distinct_answers"),
            most_frequent["answer"].alias("top_answer"),
            count_answers_if(F.col("is_label")).alias("effort_labels"),
            F.array_join(code_counts, ",").alias("code_counts"),
            count_answers_if(is_code).alias("codes"),
        )
        .withColumn("kind", kind)
        .drop("codes")
    )
