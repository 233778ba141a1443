"""Validate survey responses and map their answer columns to question roles."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.columns import evaluate_once, verbatim
from monthwise.functions.dates import parse_timestamp, may_be_in_months
from monthwise.functions.numbers import parse_number
from monthwise.period import DateRange, Period
from monthwise.runtime.folders import materialize
from monthwise.runtime.sizing import broadcast_if_small, is_small

# Lowercase values that mark a response as completed or as a preview, in each export language.
FINISHED_FLAGS = ("verdadero", "true", "1")
PREVIEW_STATUSES = ("vista previa de encuesta", "survey preview")

# Response metadata columns. Any other string column holds the answers to a question.
RESPONSE_METADATA_COLUMNS = (
    "survey",
    "response_id",
    "start_date",
    "status",
    "finished",
    "duration_seconds",
    "coded_theme",
)
DISPLAY_ORDER = ("display_order", "survey")

# The roles that a survey's configuration can assign to answer columns, each mapped to the default
# column used when the configuration does not specify one.
ROLES = {"effort": "q1", "doubts": None, "other": None, "awareness": "q2"}

# Metrics prefix answer columns internally so that question names cannot collide with other columns.
ANSWER_PREFIX = "answer_to_"


@dataclass(frozen=True)
class CleanedResponses:
    """Responses with validated flags and start times, accepted by metrics in place of the raw source.

    ``during`` returns at least the responses that started in a date range, or all of them for None.
    Rows follow the schema of :func:`with_prefixed_answers`, with a parsed ``started_at``.
    """

    during: Callable[[DateRange | None], DataFrame]


Responses = DataFrame | CleanedResponses


def is_finished() -> Column:
    return F.lower("finished").isin(*FINISHED_FLAGS)


def is_preview() -> Column:
    return F.lower("status").isin(*PREVIEW_STATUSES)


def is_configured() -> Column:
    return F.coalesce(F.col("sheet_tab") != "", F.lit(False))


def get_answer_columns(responses: DataFrame) -> list[str]:
    """Return the columns that a survey's configuration can assign a role to."""
    string_cols = [name for name, dtype in responses.dtypes if dtype == "string"]
    return [name for name in string_cols if name not in RESPONSE_METADATA_COLUMNS]


def get_role_column(role: str) -> Column:
    """Return the name of the answer column configured for ``role``, or the role's default."""
    return F.coalesce(f"{role}_column", F.lit(ROLES[role]))


def started_within(days: DateRange) -> Column:
    """Check whether ``started_at`` is within ``days``. The last day ends at exactly 23:59:59."""
    start = f"{days.start} 00:00:00"
    end = f"{days.end} 23:59:59"
    return F.expr(
        f"started_at BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"
    )


def _flag_failure_conditions(responses: DataFrame) -> dict[str, Column]:
    """Return failure conditions keyed by outcome, skipping flags whose column is missing."""
    if "start_date" not in responses.columns:
        raise ValueError("survey responses need a start_date column")
    conditions = {}
    if "finished" in responses.columns:
        conditions["unfinished"] = ~F.coalesce(is_finished(), F.lit(False))
    if "status" in responses.columns:
        conditions["preview"] = F.coalesce(is_preview(), F.lit(False))
    return conditions


def get_columns_by_role(
    specs: DataFrame, roles: Sequence[str], columns: Sequence[str]
) -> dict[str, list[str]]:
    """Map each role to the subset of ``columns`` that any survey may use for it."""
    if not roles or not is_small(specs):
        return dict.fromkeys(roles, list(columns))
    spec_rows = specs.select(
        *[get_role_column(role).alias(role) for role in roles]
    ).collect()
    return {
        role: sorted({row[role] for row in spec_rows}.intersection(columns))
        for role in roles
    }


def with_prefixed_answers(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the metadata columns, any ``extra_cols``, and the prefixed answer columns."""
    metadata_cols = [
        name
        for name in responses.columns
        if name in ("row_seq", *RESPONSE_METADATA_COLUMNS, *extra_cols)
    ]
    answer_cols = [
        verbatim(name).alias(ANSWER_PREFIX + name)
        for name in get_answer_columns(responses)
    ]
    return responses.select(*metadata_cols, *answer_cols)


def get_answer(question: str) -> Column:
    """Return the prefixed column that holds a valid response's answer to ``question``."""
    return verbatim(ANSWER_PREFIX + question)


def with_role_answers(
    prefixed_responses: DataFrame, specs: DataFrame, roles: Sequence[str]
) -> DataFrame:
    """Join each response to its survey's configuration and add ``<role>_answer`` for each role.

    ``has_<role>`` indicates whether the configured column exists. Answer columns account for most
    of the row size, so those that no survey uses for a role are not referenced and can be pruned.
    """
    answer_cols = [
        name for name in prefixed_responses.columns if name.startswith(ANSWER_PREFIX)
    ]
    questions = [name.removeprefix(ANSWER_PREFIX) for name in answer_cols]
    role_exprs = {}
    for role, columns in get_columns_by_role(specs, roles, questions).items():
        configured_name = get_role_column(role)
        candidates = [
            F.when(configured_name == column, get_answer(column)) for column in columns
        ]
        role_exprs[f"{role}_answer"] = F.coalesce(
            *candidates, F.lit(None).cast("string")
        )
        role_exprs[f"has_{role}"] = F.coalesce(
            configured_name.isin(columns), F.lit(False)
        )
    return prefixed_responses.join(broadcast_if_small(specs), "survey").withColumns(
        role_exprs
    )


def filter_completed_responses(
    responses: DataFrame, days: DateRange | None = None
) -> DataFrame:
    """Return completed, non-preview rows with a valid start time, for :class:`CleanedResponses`."""
    for is_invalid in _flag_failure_conditions(responses).values():
        responses = responses.filter(~is_invalid)
    if days is not None:
        responses = responses.filter(may_be_in_months("start_date", days))
    return (
        with_prefixed_answers(responses)
        .withColumn("started_at", evaluate_once(parse_timestamp("start_date")))
        .filter(F.col("started_at").isNotNull())
        .drop("start_date", "status", "finished")
    )


def get_valid_responses(
    responses: Responses,
    specs: DataFrame,
    days: DateRange | None = None,
    roles: Sequence[str] = (),
) -> DataFrame:
    """Return completed, non-preview responses to configured surveys, with ``started_at``.

    This is the entry point for every survey metric. It needs no shuffle and supports streaming
    input. Extra source columns, whatever their names, are treated only as candidate answer columns.
    """
    is_cleaned = isinstance(responses, CleanedResponses)
    completed = (
        responses.during(days)
        if is_cleaned
        else filter_completed_responses(responses, days)
    )
    if days is not None:
        completed = completed.filter(started_within(days))
    return with_role_answers(completed, specs.filter(is_configured()), roles)


def cleaned_once(responses: DataFrame, days: DateRange) -> CleanedResponses:
    """Clean and materialize the responses for ``days`` so that several metrics can reuse them."""
    materialized = materialize(filter_completed_responses(responses, days))

    def get_responses(requested: DateRange | None) -> DataFrame:
        is_covered = (
            requested is not None
            and days.start <= requested.start
            and requested.end <= days.end
        )
        return (
            materialized
            if is_covered
            else filter_completed_responses(responses, requested)
        )

    return CleanedResponses(get_responses)


def clean_responses(
    responses: Responses, specs: DataFrame, period: Period
) -> DataFrame:
    """Return the month's valid responses, with survey-specific columns mapped to common roles."""
    roles = ("effort", "doubts", "other")
    valid_responses = get_valid_responses(responses, specs, period.days, roles)
    return valid_responses.select(
        "row_seq",
        "survey",
        _column_or_null(valid_responses, "response_id"),
        "started_at",
        _column_or_null(valid_responses, "duration_seconds"),
        *[f"{role}_answer" for role in roles],
    )


def _column_or_null(responses: DataFrame, name: str) -> Column:
    return (
        F.col(name)
        if name in responses.columns
        else F.lit(None).cast("string").alias(name)
    )


def with_duration(responses: DataFrame) -> DataFrame:
    """Add a null ``duration_seconds`` column if the source does not have one."""
    return responses.withColumn(
        "duration_seconds", _column_or_null(responses, "duration_seconds")
    )


def with_validation_outcome(responses: DataFrame, specs: DataFrame) -> DataFrame:
    """Add an ``outcome`` to every response: ``valid``, or the first reason the metrics drop it."""
    # A name longer than every existing column name cannot collide with any of them.
    marker_col = "x" * (1 + max(map(len, responses.columns)))
    configured_surveys = specs.filter(is_configured()).select(
        "survey", F.lit(True).alias(marker_col)
    )
    outcome = F.when(F.col(marker_col).isNull(), "not_configured")
    for reason, is_invalid in _flag_failure_conditions(responses).items():
        outcome = outcome.when(is_invalid, reason)
    outcome = outcome.when(parse_timestamp("start_date").isNull(), "bad_start_date")
    source_cols = [
        verbatim(name) for name in responses.columns if name.lower() != "outcome"
    ]
    return responses.join(
        broadcast_if_small(configured_surveys), "survey", "left"
    ).select(*source_cols, outcome.otherwise("valid").alias("outcome"))


def cast_response_types(responses: DataFrame) -> DataFrame:
    """Cast exported responses to typed columns. Empty and unparseable values become null."""

    def empty_to_null(name: str) -> Column:
        return F.nullif(verbatim(name), F.lit("")).alias(name)

    return responses.select(
        "file_id",
        "row_no",
        "survey",
        empty_to_null("response_id"),
        parse_timestamp("start_date").alias("started_at"),
        is_finished().alias("is_finished"),
        is_preview().alias("is_preview"),
        parse_number("duration_seconds").alias("duration_seconds"),
        *map(empty_to_null, get_answer_columns(responses)),
    )
