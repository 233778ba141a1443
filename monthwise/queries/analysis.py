"""Queries that span multiple report sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.metrics import significance
from monthwise.metrics.audits import AUDITED_COLUMNS
from monthwise.period import Period
from monthwise.plans.users import UserFacts
from monthwise.queries.settings import REPORT_MONTH, resolve_output_folder
from monthwise.queries.surveys import survey_tables
from monthwise.sources.tables import read_table, read_tables, read_tables_by_name


def user_month_facts(
    spark: SparkSession,
    source: str,
    period: Period | None = None,
    output: str | None = None,
) -> DataFrame:
    """Store payments, tickets, NPS score, campaign stages and visits per user and month.

    If ``period`` is given, only that month is rebuilt.
    """
    user_facts = UserFacts(spark, resolve_output_folder(spark, output, "user-facts"))
    user_facts.build(
        read_tables_by_name(spark, source, *AUDITED_COLUMNS, "campaigns"), period
    )
    return user_facts.facts.read()


def rate_change_significance(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Test month-over-month changes in NPS, ease and conversion for statistical significance."""
    date_range = period.whole_months(2)
    campaign_tables = read_tables(
        spark, source, "message_events", "campaigns", "page_tracks"
    )
    tallies = [
        significance.nps_tallies(
            read_table(spark, source, "nps_responses"), date_range
        ),
        significance.ease_tallies(*survey_tables(spark, source), date_range),
        significance.conversion_tallies(*campaign_tables, date_range),
    ]
    return significance.compare_monthly_rates(tallies, period)
