"""Campaign reach metrics from the message log.

Stages are independent sets of users, so an open rate can exceed 100 when delivery receipts are
missing. Exact distinct user counts come from pre-aggregating the log to one row of flags per user
and group. This happens before the shuffle, so high-volume accounts or campaigns do not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.dates import month_key, month_start
from monthwise.functions.numbers import bit_mask, percent
from monthwise.operators.ordering import with_rank
from monthwise.operators.overlap import intersection_sizes
from monthwise.operators.sketches import (
    build_distinct_sketches,
    estimate_union_cardinality,
)
from monthwise.period import (
    TREND_MONTHS,
    DateRange,
    Period,
    in_date_range,
    in_any_date_range,
)
from monthwise.runtime.folders import materialize
from monthwise.runtime.sizing import broadcast_if_small
from monthwise.sources.tables import literal_table

Stages = Mapping[str, Sequence[str]]

# Event types for each stage: the push notification type first, then the email type.
STAGES: Stages = {
    "sent": ("create", "processed"),
    "delivered": ("shown", "delivered"),
    "opened": ("open",),
}

# Campaigns with the same values in these columns are reported together.
GROUP_COLUMNS = ("country", "channel", "flow")


class CampaignGroups:
    """Numeric surrogate keys for campaign groups, far cheaper to hash and shuffle than strings."""

    def __init__(
        self, campaigns: DataFrame, columns: Sequence[str] = GROUP_COLUMNS
    ) -> None:
        group_no = F.min("campaign_id")
        group_window = Window.partitionBy(*columns)
        self.members = campaigns.select(
            "campaign_id", group_no.over(group_window).alias("group_no")
        )
        self._names = campaigns.select(F.col("campaign_id").alias("group_no"), *columns)

    def named(self, df: DataFrame) -> DataFrame:
        """Replace the ``group_no`` surrogate key with the group's columns."""
        return df.join(broadcast_if_small(self._names), "group_no").drop("group_no")


def get_stage_events(
    events: DataFrame,
    campaigns: DataFrame,
    days: DateRange | None = None,
    stages: Stages = STAGES,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Return events of listed campaigns with a non-null date and user, plus a flag per stage.

    Events that match no stage, or none of the stages in ``only``, are filtered out at the scan.
    """
    stages = {stage: stages[stage] for stage in only or stages}
    date_filter = in_date_range("event_date", days)
    event_type = F.col("event_type")
    return (
        events.filter(
            date_filter
            & F.col("user_id").isNotNull()
            & event_type.isin(*chain(*stages.values()))
        )
        .join(broadcast_if_small(campaigns), "campaign_id")
        .withColumns(
            {stage: event_type.isin(*types) for stage, types in stages.items()}
        )
    )


def stage_reached_flags(stages: Sequence[str] | Stages) -> list[Column]:
    """Return aggregates that flag whether any of a user's events belongs to each stage."""
    return [F.bool_or(stage).alias(stage) for stage in stages]


def stage_counts(stages: Stages) -> list[Column]:
    """Return aggregates that count the users who reached each stage."""
    return [F.count_if(stage).alias(stage) for stage in stages]


def stage_name(stages: Stages) -> Column:
    """Return the stage name for a row of :func:`get_stage_events`."""
    return F.coalesce(*[F.when(F.col(stage), stage) for stage in stages]).alias("stage")


def open_rate() -> Column:
    return percent("opened", "delivered").alias("open_rate")


def campaign_trend(
    events: DataFrame, campaigns: DataFrame, days: DateRange, stages: Stages = STAGES
) -> DataFrame:
    """Return users per stage and open rate by month, country and channel. Gaps are not filled."""
    groups = CampaignGroups(campaigns, ["country", "channel"])
    return (
        get_stage_events(events, groups.members, days, stages)
        .groupBy("user_id", month_start("event_date").alias("month"), "group_no")
        .agg(*stage_reached_flags(stages))
        .groupBy("month", "group_no")
        .agg(*stage_counts(stages))
        .transform(groups.named)
        .select(
            month_key("month").alias("month"),
            "country",
            "channel",
            *stages,
            open_rate(),
        )
        .orderBy("month", "country", "channel")
    )


def monthly_campaign_trends(
    events: DataFrame,
    campaigns: DataFrame,
    periods: Sequence[Period],
    months: int = TREND_MONTHS,
) -> DataFrame:
    """Return the trailing trend for each ``report_month``, aggregating shared months only once.

    Each trend covers only the last days of its oldest month, so those are aggregated separately.
    """
    trend_starts = [period.trailing_months(months).start for period in periods]
    partial_ranges = [DateRange(start, Period.of(start).end) for start in trend_starts]
    full_range = DateRange(min(trend_starts), max(periods).end)
    partial_events = events.filter(in_any_date_range("event_date", partial_ranges))
    full_trend, partial_trend = (
        campaign_trend(df, campaigns, full_range) for df in (events, partial_events)
    )
    month_mapping = [
        (period.start, period.shifted(-offset).key, offset == months - 1)
        for period in periods
        for offset in range(months)
    ]
    schema = "report_month date, month string, is_oldest boolean"
    return (
        full_trend.withColumn("is_oldest", F.lit(False))
        .unionByName(partial_trend.withColumn("is_oldest", F.lit(True)))
        .join(
            literal_table(events.sparkSession, month_mapping, schema),
            ["month", "is_oldest"],
        )
        .drop("is_oldest")
    )


def densify_trend(trend: DataFrame, value_col: str = "open_rate") -> DataFrame:
    """Expand the trend to every combination of its months and series, filling gaps with null."""
    trend = materialize(trend)
    series_key = F.struct("country", "channel")
    # A series has at most one value per calendar month, which bounds the size of both collections.
    months = trend.agg(F.sort_array(F.collect_set("month"))).scalar()
    values_by_month = F.map_from_entries(
        F.collect_list(F.struct("month", F.col(value_col).cast("double")))
    )
    return (
        trend.groupBy(series_key.alias("series"))
        .agg(values_by_month.alias("cells"))
        .withColumn("months", months)
        .select("series.*", "cells", F.posexplode("months").alias("place", "month"))
        .select(
            "month",
            (F.col("place") + 1).alias("month_no"),
            "country",
            "channel",
            F.concat_ws(" ", "country", "channel").alias("series"),
            F.try_element_at("cells", "month").alias("value"),
        )
    )


def campaign_activity(
    events: DataFrame, campaigns: DataFrame, period: Period, stages: Stages = STAGES
) -> DataFrame:
    """Return the month's activity per campaign.

    Includes listed campaigns with no events and unlisted campaigns that have events.
    """
    event_type = F.col("event_type")
    has_user = F.col("user_id").isNotNull()
    activity = (
        events.filter(
            period.days.contains("event_date") & F.col("campaign_id").isNotNull()
        )
        .withColumns(
            {
                stage: has_user & event_type.isin(*types)
                for stage, types in stages.items()
            }
        )
        .groupBy("campaign_id", "user_id")
        .agg(
            F.count("*").alias("events"),
            *stage_reached_flags(stages),
            F.max("event_date").alias("latest"),
        )
        .groupBy("campaign_id")
        .agg(
            F.sum("events").alias("events"),
            *stage_counts(stages),
            F.max("latest").alias("last_event_date"),
        )
    )
    listed_campaigns = campaigns.withColumn("is_listed", F.lit(True))
    return listed_campaigns.join(activity, "campaign_id", "full").select(
        "campaign_id",
        F.col("is_listed").isNotNull().alias("is_listed"),
        *GROUP_COLUMNS,
        *[
            F.coalesce(count_col, F.lit(0)).alias(count_col)
            for count_col in ("events", *stages)
        ],
        "last_event_date",
    )


def campaign_stage_patterns(
    events: DataFrame, campaigns: DataFrame, period: Period, stages: Stages = STAGES
) -> DataFrame:
    """Count each group's users by the exact combination of stages they reached."""
    groups = CampaignGroups(campaigns)
    return (
        get_stage_events(events, groups.members, period.days, stages)
        .groupBy("user_id", "group_no")
        .agg(*stage_reached_flags(stages))
        .groupBy("group_no", *stages)
        .agg(F.count("*").alias("users"))
        .transform(groups.named)
        .select(
            *GROUP_COLUMNS,
            *[F.col(stage).alias(f"was_{stage}") for stage in stages],
            "users",
        )
    )


def campaign_reach_rollup(
    events: DataFrame,
    campaigns: DataFrame,
    period: Period,
    months: int = TREND_MONTHS,
    stages: Stages = STAGES,
) -> DataFrame:
    """Count exact distinct users per stage for every grouping set of month, country and channel.

    A cube would shuffle each user eight times. Instead, a user's months are encoded as a bitmask,
    and subtotals are computed after repartitioning the pre-aggregated rows by user.
    """
    if months > 63:
        raise ValueError(f"a rollup covers at most 63 months, not {months}")
    periods = period.shifted(1 - months).through(period)
    first = periods[0]
    month_no = (
        (F.year("event_date") - first.year) * 12 + F.month("event_date") - first.month
    )
    month_masks = [F.bit_or(stage).alias(stage) for stage in stages]

    subtotal_key = F.lit(None).cast("string")
    grouping_sets = [
        F.struct(country.alias("country"), channel.alias("channel"))
        for country, channel in product(
            [F.col("country"), subtotal_key], [F.col("channel"), subtotal_key]
        )
    ]
    user_masks = (
        get_stage_events(events, campaigns, period.whole_months(months), stages)
        .withColumns(
            {stage: F.when(F.col(stage), bit_mask(month_no)) for stage in stages}
        )
        .groupBy("user_id", "country", "channel")
        .agg(*month_masks)
        .repartition("user_id")
        .select("user_id", *stages, F.inline(F.array(*grouping_sets)))
        .groupBy("user_id", "country", "channel")
        .agg(*month_masks)
    )

    def count_users(month: Column, mask: int) -> Column:
        user_counts = [
            F.count_if(F.col(stage).bitwiseAND(mask) != 0).alias(stage)
            for stage in stages
        ]
        return F.struct(month.alias("month"), *user_counts)

    monthly_counts = [
        count_users(F.lit(month.key), 1 << n) for n, month in enumerate(periods)
    ]
    return (
        user_masks.groupBy("country", "channel")
        .agg(
            F.array(
                *monthly_counts, count_users(subtotal_key, (1 << months) - 1)
            ).alias("spans")
        )
        .select("country", "channel", F.inline("spans"))
        .filter(F.greatest(*stages) > 0)
        .select("month", "country", "channel", *stages, open_rate())
    )


def campaign_audience_overlap(
    events: DataFrame, campaigns: DataFrame, period: Period, stages: Stages = STAGES
) -> DataFrame:
    """Return shared users and Jaccard similarity for campaign pairs delivered to common users."""
    campaign_index = with_rank(
        campaigns.select("campaign_id"), [], ["campaign_id"]
    ).select("campaign_id", (F.col("rank_no") - 1).alias("set_no"))
    deliveries = get_stage_events(
        events, campaign_index, period.days, stages, only=["delivered"]
    )
    overlaps = intersection_sizes(deliveries, "user_id", "set_no", campaigns.count())

    audience_size = F.max(F.when(F.col("set_a") == F.col("set_b"), F.col("shared")))
    for side in "ab":
        campaign_lookup = campaign_index.toDF(f"campaign_{side}", f"set_{side}")
        overlaps = overlaps.withColumn(
            f"users_{side}", audience_size.over(Window.partitionBy(f"set_{side}"))
        )
        overlaps = overlaps.join(broadcast_if_small(campaign_lookup), f"set_{side}")
    union_size = F.col("users_a") + F.col("users_b") - F.col("shared")
    return overlaps.filter(F.col("set_a") < F.col("set_b")).select(
        "campaign_a",
        "campaign_b",
        "users_a",
        "users_b",
        F.col("shared").alias("shared_users"),
        (F.col("shared") / union_size).alias("overlap_share"),
    )


def build_daily_reach_sketches(
    events: DataFrame, campaigns: DataFrame, stages: Stages = STAGES
) -> DataFrame:
    """Build a fixed-size ``sketch`` of distinct users per day, country, channel and stage."""
    keys = [F.col("event_date").alias("day"), "country", "channel", stage_name(stages)]
    return build_distinct_sketches(
        get_stage_events(events, campaigns, stages=stages), keys, "user_id"
    )


def _approx_users() -> Column:
    return estimate_union_cardinality().alias("approx_users")


def approx_reach(sketches: DataFrame, days: DateRange) -> DataFrame:
    """Estimate distinct users per country, channel and stage over any date range."""
    sketches_in_range = sketches.filter(days.contains("day"))
    return sketches_in_range.groupBy("country", "channel", "stage").agg(_approx_users())


def approx_monthly_reach(sketches: DataFrame) -> DataFrame:
    """Compute :func:`approx_reach` for each month, plus an all-time total labeled ``all``."""
    return (
        sketches.withColumn("span", F.explode(F.array(month_key("day"), F.lit("all"))))
        .groupBy("span", "country", "channel", "stage")
        .agg(_approx_users())
    )
