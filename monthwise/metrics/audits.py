"""Data quality checks to run on the inputs before relying on a report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.dates import month_key, month_start
from monthwise.functions.numbers import bit_mask, percent
from monthwise.metrics.responses import ROLES, get_role_column, get_valid_responses
from monthwise.operators.presentation import union_tables
from monthwise.runtime.sizing import broadcast_if_small
from monthwise.sources.exports import HEADERS

# Table name -> (ID column, event time column used to assign the month, user column).
AUDITED_COLUMNS = {
    "message_events": ("event_id", "event_date", "user_id"),
    "page_tracks": ("track_id", "ds", "usr.user_id"),
    "payment_transactions": ("transaction_id", "created_at", "user_id"),
    "support_tickets": ("ticket_id", "created_at", "user_id"),
    "nps_responses": ("nps_id", "response_date", "user_id"),
}

# Candidate delays, in days, between month end and the report run.
LOAD_DELAY_DAYS = (0, 1, 2, 3, 5, 7, 14, 30, 45)


def _audit_table(table_name: str, df: DataFrame) -> DataFrame:
    id_col, time_col, user_col = AUDITED_COLUMNS[table_name]
    # Count distinct IDs with 64-bit bitmaps, so consecutive IDs shuffle as only a few rows.
    bucket = F.shiftright(id_col, 6)
    id_bit = bit_mask(F.col(id_col).bitwiseAND(63).cast("int"))
    return (
        df.withColumn("month", month_start(time_col))
        .groupBy("month", bucket)
        .agg(
            F.count("*").alias("row_count"),
            F.bit_or(id_bit).alias("ids"),
            F.count_if(F.col(user_col).isNull()).alias("null_users"),
            F.count_if(F.to_date("loaded_at") > F.last_day("month")).alias("late_rows"),
            F.max("loaded_at").alias("loaded_at"),
        )
        .groupBy("month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(F.col("row_count") - F.bit_count("ids")).alias("repeated_ids"),
            F.sum("null_users").alias("null_users"),
            F.sum("late_rows").alias("late_rows"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .withColumn("month", month_key("month"))
        .select(F.lit(table_name).alias("source"), "*")
    )


def source_quality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate IDs, null users and rows loaded after month end, per table and month."""
    return union_tables([_audit_table(name, df) for name, df in tables.items()])


def load_completeness(
    tables: Mapping[str, DataFrame], delay_days: Sequence[int] = LOAD_DELAY_DAYS
) -> DataFrame:
    """Return the percentage of current rows loaded N days after month end, per table and month."""

    def get_load_delays(table_name: str, df: DataFrame) -> DataFrame:
        time_col = AUDITED_COLUMNS[table_name][1]
        return df.filter(F.col(time_col).isNotNull()).select(
            F.lit(table_name).alias("source"),
            month_start(time_col).alias("month"),
            F.datediff("loaded_at", F.last_day(time_col)).alias("wait"),
        )

    loaded_counts = [
        F.struct(
            F.lit(days).alias("days_waited"),
            F.count_if(F.col("wait") <= days).alias("loaded"),
        )
        for days in delay_days
    ]
    return (
        union_tables([get_load_delays(name, df) for name, df in tables.items()])
        .groupBy("source", "month")
        .agg(F.count("*").alias("row_count"), F.array(*loaded_counts).alias("runs"))
        .select(
            "source", month_key("month").alias("month"), F.inline("runs"), "row_count"
        )
        .withColumn("pct_loaded", percent("loaded", "row_count", 2))
    )


def duplicate_response_counts(responses: DataFrame, specs: DataFrame) -> DataFrame:
    """Count valid responses that duplicate another response's ID, per survey and month."""
    response_id = F.nullif(F.col("response_id"), F.lit(""))
    return (
        get_valid_responses(responses, specs)
        .withColumn("response_id", response_id)
        .groupBy("survey", month_start("started_at").alias("month"))
        .agg(
            F.count("*").alias("responses"),
            (F.count("*") - F.count("response_id")).alias("without_id"),
            (F.count("response_id") - F.count_distinct("response_id")).alias("repeats"),
        )
        .withColumn("month", month_key("month"))
        .withColumn("pct_repeats", percent("repeats", "responses"))
    )


def user_key_match_rate(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the monthly count and share of message log users also found in the clickstream."""

    def get_user_months(
        df: DataFrame, user_col: str, date_col: str, is_message: bool
    ) -> DataFrame:
        return df.filter(
            F.col(user_col).isNotNull() & F.col(date_col).isNotNull()
        ).select(
            F.col(user_col).alias("user_id"),
            month_start(date_col).alias("month"),
            F.lit(is_message).alias("is_message"),
        )

    is_message = F.col("is_message")
    return (
        get_user_months(events, "user_id", "event_date", True)
        .unionByName(get_user_months(tracks, "usr.user_id", "ds", False))
        .groupBy("user_id", "month")
        .agg(
            F.bool_or(is_message).alias("messaged"),
            F.bool_or(~is_message).alias("tracked"),
        )
        .groupBy("month")
        .agg(
            F.count_if("messaged").alias("message_users"),
            F.count_if("tracked").alias("track_users"),
            F.count_if(F.col("messaged") & F.col("tracked")).alias("shared_users"),
        )
        .withColumn("month", month_key("month"))
        .withColumn("pct_matched", percent("shared_users", "message_users"))
    )


def validate_export_layouts(file_metadata: DataFrame, specs: DataFrame) -> DataFrame:
    """Check that each export file is readable and has the headers its survey requires."""
    role_cols = [
        get_role_column(role) if role == "effort" else F.col(f"{role}_column")
        for role in ROLES
    ]
    survey_questions = specs.select(
        "survey", F.array(*map(F.upper, role_cols)).alias("questions")
    )
    required = F.array_append(F.coalesce("questions", F.array()), HEADERS["start_date"])
    missing = F.array_except(F.filter(required, lambda header: header != ""), "headers")
    missing_headers = F.when(
        F.col("data_rows") > 0, F.array_join(F.sort_array(missing), ",")
    )
    status = (
        F.when(F.col("problem").isNotNull(), "unreadable")
        .when(F.col("data_rows") == 0, "no_rows")
        .when(F.col("missing_headers") != "", "missing_headers")
        .otherwise("ok")
    )
    return (
        file_metadata.join(broadcast_if_small(survey_questions), "survey", "left")
        .withColumn("missing_headers", missing_headers)
        .select(
            "file_id", "survey", status.alias("status"), "data_rows", "missing_headers"
        )
    )
