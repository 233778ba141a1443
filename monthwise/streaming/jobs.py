"""Streaming jobs. Each takes input streams and a sink, and returns the table it maintains.

No job uses a watermark, so late-arriving rows are always counted in the correct period.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.dates import month_key, month_start
from monthwise.metrics.business import daily_totals
from monthwise.metrics.campaigns import (
    GROUP_COLUMNS,
    STAGES,
    Stages,
    open_rate,
    get_stage_events,
    stage_name,
)
from monthwise.metrics.clickstream import (
    SESSION_GAP,
    TARGETS,
    Target,
    filter_signed_in,
    get_target_views,
)
from monthwise.metrics.experience import current_tickets, nps_history
from monthwise.metrics.surveys import daily_effort_counts
from monthwise.operators.sessions import views_to_spans, merge_spans
from monthwise.sources.exports import (
    export_file_summaries,
    export_responses,
    parse_exports,
)
from monthwise.sources.stored import StoredTable
from monthwise.streaming.sinks import LiveTable, Sink, deduplicate_stream


def keep_daily_transactions(payments: DataFrame, sink: Sink) -> LiveTable:
    """Maintain daily transaction counts and amounts."""
    return sink.keep_totals(daily_totals(payments))


def keep_nps(responses: DataFrame, sink: Sink) -> LiveTable:
    """Maintain monthly NPS class counts and scores, deduplicating redelivered responses."""
    dated_responses = responses.filter(F.col("response_date").isNotNull()).drop(
        "loaded_at"
    )
    return sink.keep_totals(nps_history(deduplicate_stream(dated_responses)))


def keep_effort_counts(responses: DataFrame, specs: DataFrame, sink: Sink) -> LiveTable:
    """Maintain response counts per effort class, by survey and day."""
    return sink.keep_totals(daily_effort_counts(responses, specs))


def keep_campaign_stages(
    events: DataFrame, campaigns: DataFrame, sink: Sink, stages: Stages = STAGES
) -> LiveTable:
    """Maintain exact distinct user counts per stage and open rates, by month and campaign group."""
    stage_events = get_stage_events(events, campaigns, stages=stages).select(
        month_start("event_date").alias("month"),
        *GROUP_COLUMNS,
        "user_id",
        stage_name(stages),
    )
    return sink.keep_totals(
        deduplicate_stream(stage_events)
        .groupBy("month", *GROUP_COLUMNS)
        .agg(*[F.count_if(F.col("stage") == stage).alias(stage) for stage in stages])
        .select(month_key("month").alias("month"), *GROUP_COLUMNS, *stages, open_rate())
    )


def keep_same_day_conversions(
    events: DataFrame,
    tracks: DataFrame,
    campaigns: DataFrame,
    sink: Sink,
    stages: Stages = STAGES,
    targets: Sequence[Target] = TARGETS,
) -> LiveTable:
    """Append one row per group, user, day and target once both the open and the visit arrive.

    Both sides are deduplicated before the stream-stream join, so each conversion is emitted once
    and the state holds only a few rows per user and day.
    """
    opens = get_stage_events(events, campaigns, stages=stages, only=["opened"]).select(
        *GROUP_COLUMNS, "user_id", F.col("event_date").alias("day")
    )
    visits = get_target_views(tracks, targets=targets)
    conversions = deduplicate_stream(opens).join(
        deduplicate_stream(visits), ["user_id", "day"]
    )
    return sink.keep_appended(
        conversions.select(*GROUP_COLUMNS, "user_id", "day", "target")
    )


def ticket_table(spark: SparkSession, sink: Sink) -> StoredTable:
    """Return the table that :func:`keep_current_tickets` maintains in ``sink``."""
    return StoredTable(spark, sink.table_path, current_tickets)


def keep_current_tickets(tickets: DataFrame, sink: Sink) -> LiveTable:
    """Upsert the latest version of each ticket, handling out-of-order updates."""
    return sink.keep_merged(tickets, ticket_table(tickets.sparkSession, sink))


def session_table(
    spark: SparkSession, sink: Sink, gap: timedelta = SESSION_GAP
) -> StoredTable:
    """Return the table that :func:`keep_visit_sessions` maintains in ``sink``."""
    return StoredTable(
        spark, sink.table_path, lambda spans: merge_spans(spans, ["user_id"], gap)
    )


def keep_visit_sessions(
    tracks: DataFrame, sink: Sink, gap: timedelta = SESSION_GAP
) -> LiveTable:
    """Sessionize page views by user. A late view can extend a session or merge two sessions."""
    valid_tracks = filter_signed_in(tracks).filter(F.col("tracked_at").isNotNull())
    views = deduplicate_stream(valid_tracks.select("track_id", "user_id", "tracked_at"))
    spans = views_to_spans(views, ["user_id"], "tracked_at")
    return sink.keep_merged(spans, session_table(tracks.sparkSession, sink, gap))


def _export_totals(parsed: DataFrame) -> DataFrame:
    files = export_file_summaries(parsed).select("survey", "data_rows", "problem")
    responses_with_id = export_responses(parsed).filter(F.col("response_id") != "")
    responses = deduplicate_stream(responses_with_id.select("survey", "response_id"))
    return (
        files.unionByName(responses, allowMissingColumns=True)
        .groupBy("survey")
        .agg(
            F.count("data_rows").alias("files"),
            F.count("problem").alias("unreadable_files"),
            F.coalesce(F.sum("data_rows"), F.lit(0)).alias("records"),
            F.count("response_id").alias("distinct_responses"),
        )
    )


def keep_survey_files(files: DataFrame, sink: Sink) -> LiveTable:
    """Maintain counts of export files, records and distinct responses per survey.

    An ingestion query parses each file exactly once and appends its responses and a summary row to
    the sink's ``records`` table. The summary gives the reason if the file is unreadable. Use
    ``export_responses`` and ``unreadable_exports`` to select those rows. A second query streams
    from that table and aggregates the totals.
    """
    parsed = parse_exports(files)
    records_sink = sink / "records"
    records_table = records_sink.keep_appended(parsed)
    if not sink.every:
        records_table.wait()
    records_stream = files.sparkSession.readStream.schema(parsed.schema).parquet(
        records_sink.table_path
    )
    totals_table = (sink / "totals").keep_totals(_export_totals(records_stream))
    return LiveTable(records_table.queries + totals_table.queries, totals_table.read)
