"""Monthly user activity, aggregated across all loaded tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.dates import month_key, month_start
from monthwise.functions.numbers import bit_mask
from monthwise.metrics.audits import AUDITED_COLUMNS
from monthwise.metrics.campaigns import STAGES
from monthwise.metrics.clickstream import TARGETS
from monthwise.operators.presentation import union_tables
from monthwise.period import DateRange
from monthwise.runtime.sizing import broadcast_if_small

_USER_MONTH_KEYS = ("user_id", "month")


def _day_bitmask(condition: Column, date_col: str) -> Column:
    return F.bit_or(F.when(condition, bit_mask(F.dayofmonth(date_col))))


def user_activity(
    tables: Mapping[str, DataFrame], date_range: DateRange | None = None
) -> DataFrame:
    """Return the ``rows`` count and table-specific metrics per ``source`` table, user and month.

    Each table is scanned once and partially aggregated before its shuffle, so high-volume users
    cause no skew. Rows without a user or a date are counted under a null key. Events of campaigns
    missing from ``tables["campaigns"]`` are counted under a null user.
    """

    def aggregate_table(
        table: str, aggs: Sequence[Column] = (), extra_keys: Sequence[str] = ()
    ) -> DataFrame:
        _, time_col, user_col = AUDITED_COLUMNS[table]
        df = (
            tables[table]
            if date_range is None
            else tables[table].filter(date_range.contains(time_col))
        )
        keys = F.col(user_col).alias("user_id"), month_start(time_col).alias("month")
        aggregated = df.groupBy(*keys, *extra_keys).agg(
            F.count("*").alias("rows"), *aggs
        )
        return aggregated.withColumn("source", F.lit(table))

    in_stage = {
        stage: F.col("event_type").isin(*types) for stage, types in STAGES.items()
    }
    stage_flags = [
        F.bool_or(condition).alias(stage) for stage, condition in in_stage.items()
    ]
    open_days = _day_bitmask(in_stage["opened"], "event_date").alias("open_days")
    known_campaigns = tables["campaigns"].select(
        "campaign_id", F.lit(True).alias("is_listed")
    )
    messages = (
        aggregate_table(
            "message_events", [*stage_flags, open_days], extra_keys=["campaign_id"]
        )
        .join(broadcast_if_small(known_campaigns), "campaign_id", "left")
        .groupBy(
            "source",
            F.when(F.col("is_listed"), F.col("user_id")).alias("user_id"),
            "month",
        )
        .agg(
            F.sum("rows").alias("rows"),
            F.bit_or("open_days").alias("open_days"),
            *[F.count_if(stage).alias(stage) for stage in STAGES],
        )
    )
    visit_days = [
        _day_bitmask(page.is_visited(), "ds").alias(f"{page.name}_days")
        for page in TARGETS
    ]
    source_dfs = [
        aggregate_table("payment_transactions", [F.sum("amount").alias("revenue")]),
        aggregate_table("support_tickets"),
        aggregate_table(
            "nps_responses", [F.max(F.struct("response_date", "score")).alias("last")]
        ),
        aggregate_table("page_tracks", visit_days),
        messages,
    ]
    return union_tables(source_dfs).withColumn("month", month_key("month"))


def _has_user_and_month() -> Column:
    return F.col("user_id").isNotNull() & F.col("month").isNotNull()


def user_month_facts(activity: DataFrame) -> DataFrame:
    """Roll :func:`user_activity` up to one row per user and month, with metrics from all tables.

    ``last_score`` is the score of the latest response; ties go to the highest score.
    ``conv_<target>`` is true if the user opened a message and visited the target on the same day.
    """

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    def count_source_rows(table: str) -> Column:
        return sum_or_zero(F.when(F.col("source") == table, F.col("rows")))

    def has_converted(target: str) -> Column:
        common_days = F.max("open_days").bitwiseAND(F.max(f"{target}_days"))
        return F.coalesce(common_days != 0, F.lit(False)).alias(f"conv_{target}")

    # Repartition first: each key has one row per source, so map-side aggregation would barely
    # reduce the shuffle and would hold every row that a task scans in memory.
    by_user = (
        activity.filter(_has_user_and_month())
        .repartition(*_USER_MONTH_KEYS)
        .groupBy(*_USER_MONTH_KEYS)
    )
    return by_user.agg(
        count_source_rows("payment_transactions").alias("transactions"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        count_source_rows("support_tickets").alias("tickets"),
        count_source_rows("nps_responses").alias("nps_responses"),
        F.max("last.score").alias("last_score"),
        count_source_rows("page_tracks").alias("page_views"),
        *[sum_or_zero(F.col(stage)).alias(f"campaigns_{stage}") for stage in STAGES],
        *[has_converted(target.name) for target in TARGETS],
    )


def reconcile_row_counts(activity: DataFrame) -> DataFrame:
    """Split each source's monthly row count into rows used and ignored by the fact table."""
    row_count = F.col("rows")
    return activity.groupBy("source", "month").agg(
        F.sum(F.when(_has_user_and_month(), row_count).otherwise(0)).alias("used_rows"),
        F.sum(F.when(_has_user_and_month(), 0).otherwise(row_count)).alias(
            "ignored_rows"
        ),
    )
