"""Queries on page views."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from monthwise.metrics import clickstream, journeys
from monthwise.period import TREND_MONTHS, Period
from monthwise.queries.settings import (
    FUNNEL_CONVERSION_WINDOW,
    JOURNEY_CONVERSION_WINDOW,
    PAYMENT_JOURNEY,
    PLAN_FUNNEL,
    REPORT_MONTH,
)
from monthwise.sources.tables import read_table, read_tables_by_name

TRACKS = "page_tracks"


def page_visits(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return the distinct user and visit date pairs for each target page."""
    return clickstream.page_visits(read_table(spark, source, TRACKS), period)


def pricing_step_counts(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Count views and distinct users at each step of the pricing flow."""
    return clickstream.step_counts(read_table(spark, source, TRACKS), period)


def ordered_page_funnel(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    paths: Sequence[str] = PLAN_FUNNEL,
    allowance: timedelta = FUNNEL_CONVERSION_WINDOW,
) -> DataFrame:
    """Return the user count and median time to convert for each step of an ordered funnel.

    Users must visit ``paths`` in order within the conversion window ``allowance``.
    """
    tracks_df = read_table(spark, source, TRACKS)
    return clickstream.ordered_funnel(tracks_df, period.days, paths, allowance)


def journey_funnel_trend(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    steps: Sequence[journeys.Step] = PAYMENT_JOURNEY,
    allowance: timedelta = JOURNEY_CONVERSION_WINDOW,
) -> DataFrame:
    """Compute a six-month funnel trend by start month; defaults to the page-to-payment journey."""
    tables = read_tables_by_name(spark, source, *[step.table for step in steps])
    return journeys.journey_funnel(
        tables, steps, period.whole_months(TREND_MONTHS), allowance
    )


def section_behaviour(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return users, sessions, average session duration and bounce rate per site section."""
    return clickstream.section_behaviour(read_table(spark, source, TRACKS), period)


def visitor_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly cohort retention for signed-in visitors, by first-seen month."""
    return clickstream.visitor_retention(read_table(spark, source, TRACKS))


def approx_rolling_visitors(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct visitors per target page and day over a rolling 30-day window."""
    return clickstream.approx_rolling_visitors(read_table(spark, source, TRACKS))


def approx_frequent_paths(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each month's most viewed pages, as candidates for conversion targets."""
    return clickstream.approx_frequent_paths(read_table(spark, source, TRACKS))


def visitor_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts linked by shared devices into connected components.

    Use this to gauge how much user counts overstate the number of households.
    """
    return clickstream.visitor_identity_groups(read_table(spark, source, TRACKS))


def page_moves(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return the transitions and exits from each page, to identify drop-off points."""
    return clickstream.page_transitions(read_table(spark, source, TRACKS), period)


def target_reach_probability(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Compute each page's probability of leading to the pricing page, to choose landing pages."""
    return clickstream.target_reach_probability(
        read_table(spark, source, TRACKS), period
    )
