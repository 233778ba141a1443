"""Queries that replay a source's full history through a streaming job, restarting it once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.streaming import jobs
from monthwise.streaming.replay import replay


def stream_daily_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate daily transaction counts and amounts, updating them as late payments arrive."""
    return replay(spark, source, jobs.keep_daily_transactions, ["payment_transactions"])


def stream_nps(spark: SparkSession, source: str) -> DataFrame:
    """Each month's Net Promoter Score as answers arrive, with redeliveries counted once."""
    return replay(spark, source, jobs.keep_nps, ["nps_responses"])


def stream_effort_counts(spark: SparkSession, source: str) -> DataFrame:
    """Update daily effort counts per survey as responses arrive, to catch bad releases early."""
    return replay(
        spark, source, jobs.keep_effort_counts, ["survey_responses"], ["survey_specs"]
    )


def stream_campaign_stages(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct users per month, stage and campaign group as message events arrive."""
    return replay(
        spark, source, jobs.keep_campaign_stages, ["message_events"], ["campaigns"]
    )


def stream_same_day_conversions(spark: SparkSession, source: str) -> DataFrame:
    """Emit a conversion as soon as both an open and a same-day target visit have arrived."""
    stream_tables = ["message_events", "page_tracks"]
    return replay(
        spark, source, jobs.keep_same_day_conversions, stream_tables, ["campaigns"]
    )


def stream_ticket_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert support tickets as they arrive, keeping the latest version of each."""
    return replay(spark, source, jobs.keep_current_tickets, ["support_tickets"])


def stream_visit_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize page views per user, extending and merging sessions as late views arrive."""
    return replay(spark, source, jobs.keep_visit_sessions, ["page_tracks"])


def stream_survey_files(spark: SparkSession, source: str) -> DataFrame:
    """Ingest each export file once on arrival and maintain running totals per survey."""
    return replay(spark, source, jobs.keep_survey_files, ["survey_export_files"])
