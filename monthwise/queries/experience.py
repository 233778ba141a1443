"""Queries on support tickets and Net Promoter Score (NPS) responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.metrics import backlog, experience
from monthwise.models.detractors import detractor_odds, exposure_counts
from monthwise.operators.presentation import row_to_json, write_json_lines
from monthwise.period import TREND_MONTHS, Period
from monthwise.queries.settings import REPORT_MONTH, resolve_output_folder
from monthwise.runtime.folders import materialize
from monthwise.sources.tables import read_table, read_tables

PAYMENTS = "payment_transactions"
TICKETS = "support_tickets"
SCORES = "nps_responses"


def tickets_by_reason(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Count the month's tickets by reason, with share of total and mean resolution time."""
    return experience.tickets_by_reason(read_table(spark, source, TICKETS), period)


def ticket_resolution_times(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return the month's distinct and open ticket counts and median resolution time by reason."""
    return experience.ticket_resolution_times(
        read_table(spark, source, TICKETS), period
    )


def ticket_backlog(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Count opened, resolved and outstanding tickets by day and reason over six months."""
    date_range = period.whole_months(TREND_MONTHS)
    return backlog.ticket_backlog(read_table(spark, source, TICKETS), date_range)


def ticket_backlog_ages(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Count open tickets by day, reason and age bucket over six months to identify stale queues."""
    date_range = period.whole_months(TREND_MONTHS)
    return backlog.backlog_ages(read_table(spark, source, TICKETS), date_range)


def nps(spark: SparkSession, source: str, period: Period = REPORT_MONTH) -> DataFrame:
    """The month's Net Promoter Score and the shares behind it."""
    return experience.nps(read_table(spark, source, SCORES), period)


def nps_mom(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """The month's Net Promoter Score against that of the month before."""
    return experience.nps_mom(read_table(spark, source, SCORES), period)


def nps_by_ticket_reason(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Compute NPS by recent ticket reason, with a separate group for respondents with no ticket."""
    return experience.nps_by_ticket_reason(
        *read_tables(spark, source, SCORES, TICKETS), period
    )


def kpi_history(spark: SparkSession, source: str) -> DataFrame:
    """Build a monthly scorecard of revenue growth, tickets per thousand payments and NPS."""
    return experience.kpi_history(
        *read_tables(spark, source, PAYMENTS, TICKETS, SCORES)
    )


def redelivery_impact(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much duplicate rows inflate each month's revenue, ticket count and NPS."""
    return experience.duplicate_impact(
        *read_tables(spark, source, PAYMENTS, TICKETS, SCORES)
    )


def detractor_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how support contact, slow resolution and message opens affect detractor odds."""
    tables = read_tables(spark, source, SCORES, TICKETS, "message_events")
    return detractor_odds(exposure_counts(*tables))


def json_records(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the ticket counts per day and reason as JSON lines."""
    counts = materialize(experience.daily_tickets(read_table(spark, source, TICKETS)))
    write_json_lines(counts, resolve_output_folder(spark, output, "ticket-records"))
    return counts.select("day", "reason", row_to_json(counts).alias("record"))
