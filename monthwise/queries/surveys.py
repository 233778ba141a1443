"""Queries on survey responses: effort, completion time and awareness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.metrics import surveys
from monthwise.metrics.responses import DISPLAY_ORDER, clean_responses
from monthwise.operators import presentation
from monthwise.operators.ordering import with_rank
from monthwise.period import Period
from monthwise.plans.clean_store import CleanResponseStore
from monthwise.plans.publishing import Reports
from monthwise.plans.report import add_card
from monthwise.plans.responses import store_rejected_responses
from monthwise.plans.service import store_effort_scales
from monthwise.queries.settings import (
    AWARENESS_SURVEY,
    EFFORT_SCALES,
    REPORT_MONTH,
    resolve_output_folder,
)
from monthwise.sources.stored import StoredTable, current_version
from monthwise.sources.tables import read_tables


def survey_tables(spark: SparkSession, source: str) -> list[DataFrame]:
    """Read the survey responses and survey specs tables."""
    return read_tables(spark, source, "survey_responses", "survey_specs")


def survey_clean_responses(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return the month's completed, non-preview responses, mapped to a common schema."""
    return clean_responses(*survey_tables(spark, source), period)


def survey_rejects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store the responses excluded from the metrics and count them by rejection reason."""
    output_path = resolve_output_folder(spark, output, "survey-rejects")
    return store_rejected_responses(*survey_tables(spark, source), output_path)


def survey_response_store(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store valid responses by month and compute each survey's monthly metrics from the store.

    The source is loaded in three batches, and the second is replayed to simulate a retry.
    """
    responses_df, specs_df = survey_tables(spark, source)
    store = CleanResponseStore(
        spark, resolve_output_folder(spark, output, "clean-responses")
    )
    row_seq = F.col("row_seq")
    min_seq, max_seq = (
        bound or 0 for bound in responses_df.agg(F.min(row_seq), F.max(row_seq)).first()
    )
    low, high = (min_seq + (max_seq - min_seq) * i // 3 for i in (1, 2))
    in_second_batch = row_seq.between(low, high)
    for batch_filter in (
        row_seq < low,
        in_second_batch,
        row_seq > high,
        in_second_batch,
    ):
        store.load(responses_df.filter(batch_filter), specs_df)
    return surveys.monthly_survey_figures(store.responses, specs_df)


def ces_trend(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return each survey's six-month Customer Effort Score trend."""
    return surveys.ces_trend(*survey_tables(spark, source), period)


def effort_cards(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    output: str | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Add one effort card per survey to the month's report, decoding answers with its scale.

    Scales come from the ``effort_scales`` table under the report root, seeded with the defaults.
    """
    report_store = Reports(spark, resolve_output_folder(spark, output, "reports"))
    scales_folder = report_store.root / "effort_scales"
    if current_version(scales_folder) is None:
        store_effort_scales(spark, EFFORT_SCALES, scales_folder.path)
    scales_df = StoredTable(spark, scales_folder.path).read()
    cards_df = surveys.effort_cards(
        *survey_tables(spark, source), period, scales_df, order
    )
    return add_card(report_store, period, "product", "effort_cards", cards_df)


def effort_label_classes(spark: SparkSession, source: str) -> DataFrame:
    """List each effort label in use with its class, to spot unclassified or misclassified ones."""
    return surveys.effort_label_classes(*survey_tables(spark, source))


def response_time(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return each survey's completion time statistics for the month, in minutes."""
    return surveys.response_time(*survey_tables(spark, source), period)


def approx_response_time_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate median and tail completion times per survey and month."""
    return surveys.approx_response_time_quantiles(*survey_tables(spark, source))


def awareness(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return the month's distribution of answers to the offer awareness question."""
    return surveys.awareness(*survey_tables(spark, source), period, AWARENESS_SURVEY)


def survey_coverage(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Report whether each survey's cards have data, with the reason for any that don't."""
    return surveys.survey_coverage(*survey_tables(spark, source), period)


def chart_series(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return the data points for the effort, awareness and completion time charts."""
    tables = survey_tables(spark, source)
    month_no = F.row_number().over(Window.partitionBy("survey").orderBy("month"))
    effort_df = presentation.to_chart_series(
        surveys.ces_trend(*tables, period).withColumn("month_no", month_no),
        "line",
        card=F.col("survey"),
        label="month_label",
        point_no="month_no",
        skip=["responses"],
    )
    awareness_df = presentation.to_chart_series(
        surveys.awareness(*tables, period, AWARENESS_SURVEY),
        "doughnut",
        card=F.lit("awareness"),
        label="answer",
        point_no="rank_no",
    )
    response_time_df = presentation.to_chart_series(
        with_rank(surveys.response_time(*tables, period), [], DISPLAY_ORDER),
        "bar_horizontal",
        card=F.lit("response_time"),
        label="survey",
        point_no="rank_no",
        skip=["display_order"],
    )
    return presentation.union_tables([effort_df, awareness_df, response_time_df])
