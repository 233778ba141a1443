"""Data quality audit queries for the source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from monthwise.metrics import audits, loads
from monthwise.period import TREND_MONTHS, Period
from monthwise.queries.settings import DECISION_DAY, REPORT_MONTH, resolve_output_folder
from monthwise.queries.surveys import survey_tables
from monthwise.sources.stored import store
from monthwise.sources.tables import read_tables, read_tables_by_name


def _read_audited_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return read_tables_by_name(spark, source, *audits.AUDITED_COLUMNS)


def source_quality_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicate, null-user and late-arriving rows per table and month.

    Use this to identify months that need a rerun.
    """
    return audits.source_quality(_read_audited_tables(spark, source))


def load_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Measure load completeness by days since month end, to help schedule the report."""
    return audits.load_completeness(_read_audited_tables(spark, source))


def period_publish_gate(
    spark: SparkSession,
    source: str,
    day: date = DECISION_DAY,
    shares: tuple[float, float] = (loads.FIRST_SHARE, loads.FINAL_SHARE),
    output: str | None = None,
) -> DataFrame:
    """Write and return each table's load latency and each month's publish status.

    ``shares`` holds the expected completeness thresholds for publishing and finalizing a month.
    """
    readiness_df = loads.publish_readiness(
        _read_audited_tables(spark, source), day, *shares
    )
    return store(readiness_df, resolve_output_folder(spark, output, "publish-gate"))


def daily_volume_alerts(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return six months of daily row counts per table, flagging anomalies for the weekday."""
    return loads.volume_alerts(
        _read_audited_tables(spark, source), period.whole_months(TREND_MONTHS)
    )


def survey_repeat_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicate responses, which are double-counted on the survey cards."""
    return audits.duplicate_response_counts(*survey_tables(spark, source))


def user_key_match_audit(spark: SparkSession, source: str) -> DataFrame:
    """Compute the user ID match rate between message events and the clickstream.

    Conversion attribution depends on this join key.
    """
    return audits.user_key_match_rate(
        *read_tables(spark, source, "message_events", "page_tracks")
    )
