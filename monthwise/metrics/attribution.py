"""Attribution of target page visits and payments to message opens.

Events are compared by date, so a visit earlier on the day of an open counts. Each side of a join is
pre-aggregated to a few rows per user, often with the user's days encoded as a bitmask. This
prevents join skew from very active accounts and makes the same-day check a bitwise AND.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.dates import month_key, month_start, previous_month_value
from monthwise.functions.numbers import bit_mask, percent, to_wide_decimal
from monthwise.metrics.campaigns import (
    GROUP_COLUMNS,
    STAGES,
    CampaignGroups,
    Stages,
    open_rate,
    stage_reached_flags,
    stage_counts,
    get_stage_events,
)
from monthwise.metrics.clickstream import TARGETS, Target, get_target_views
from monthwise.period import DateRange, Period
from monthwise.runtime.sizing import broadcast_if_small

ATTRIBUTION_DAYS = 7


def _day_masks_overlap(days: str, other_days: str) -> Column:
    return F.coalesce(F.col(days).bitwiseAND(F.col(other_days)) != 0, F.lit(False))


def _with_visit_days(
    events: DataFrame,
    flags: Sequence[str],
    tracks: DataFrame,
    days: DateRange | None,
    targets: Sequence[Target],
) -> DataFrame:
    """Aggregate stage flags and day bitmasks per user, month and group.

    ``open_days`` marks the days with an open, and ``<target>_days`` the days with a visit.
    """

    def build_day_mask(condition: Column, date_col: str) -> Column:
        return F.bit_or(F.when(condition, bit_mask(F.dayofmonth(date_col))))

    users = events.groupBy(
        "user_id", month_start("event_date").alias("month"), "group_no"
    ).agg(
        *stage_reached_flags(flags),
        build_day_mask(F.col("opened"), "event_date").alias("open_days"),
    )
    visit_masks = [
        build_day_mask(F.col("target") == target.name, "day").alias(
            f"{target.name}_days"
        )
        for target in targets
    ]
    views = get_target_views(tracks, days, targets)
    visits = views.groupBy("user_id", month_start("day").alias("month")).agg(
        *visit_masks
    )
    return users.join(visits, ["user_id", "month"], "left")


def monthly_funnel(
    events: DataFrame,
    campaigns: DataFrame,
    tracks: DataFrame,
    days: DateRange | None = None,
    stages: Stages = STAGES,
    targets: Sequence[Target] = TARGETS,
) -> DataFrame:
    """Count users per stage and openers with a same-day visit per target, by month and group.

    The conversion rate sums over targets, so a user who visits two counts twice. Each input is
    scanned once.
    """
    groups = CampaignGroups(campaigns)
    stage_events = get_stage_events(events, groups.members, days, stages)
    conversions = {
        f"conv_{target.name}": F.count_if(
            _day_masks_overlap("open_days", f"{target.name}_days")
        )
        for target in targets
    }
    return (
        _with_visit_days(stage_events, list(stages), tracks, days, targets)
        .groupBy("month", "group_no")
        .agg(
            *stage_counts(stages),
            *[count.alias(name) for name, count in conversions.items()],
        )
        .transform(groups.named)
        .select(
            "month",
            *GROUP_COLUMNS,
            *stages,
            open_rate(),
            *conversions,
            percent(sum(map(F.col, conversions)), "opened").alias("conv_rate"),
        )
    )


def campaign_funnel(
    events: DataFrame,
    campaigns: DataFrame,
    tracks: DataFrame,
    period: Period,
    stages: Stages = STAGES,
    targets: Sequence[Target] = TARGETS,
) -> DataFrame:
    """Return :func:`monthly_funnel` for a single month, sorted by group."""
    funnel = monthly_funnel(events, campaigns, tracks, period.days, stages, targets)
    return funnel.drop("month").orderBy(*GROUP_COLUMNS)


def campaign_funnel_history(
    events: DataFrame,
    campaigns: DataFrame,
    tracks: DataFrame,
    stages: Stages = STAGES,
    targets: Sequence[Target] = TARGETS,
) -> DataFrame:
    """Return the funnel for every month, with the month-over-month change in openers."""
    prev_opened = previous_month_value(
        "opened", Window.partitionBy(*GROUP_COLUMNS).orderBy("month")
    )
    return (
        monthly_funnel(events, campaigns, tracks, None, stages, targets)
        .withColumn("opened_change", F.col("opened") - prev_opened)
        .withColumn("month", month_key("month"))
    )


def same_day_attribution(
    events: DataFrame,
    campaigns: DataFrame,
    tracks: DataFrame,
    period: Period,
    stages: Stages = STAGES,
    targets: Sequence[Target] = TARGETS,
) -> DataFrame:
    """Return one row per group, user and open date, with a same-day visit flag for each target."""
    groups = CampaignGroups(campaigns)
    opens = get_stage_events(
        events, groups.members, period.days, stages, only=["opened"]
    )
    return (
        groups.named(_with_visit_days(opens, [], tracks, period.days, targets))
        .withColumn("day_no", F.explode(F.sequence(F.lit(1), F.lit(period.end.day))))
        .withColumn("this_day", bit_mask(F.col("day_no")))
        .filter(_day_masks_overlap("this_day", "open_days"))
        .select(
            *GROUP_COLUMNS,
            "user_id",
            F.date_add("month", F.col("day_no") - 1).alias("open_date"),
            *[
                _day_masks_overlap("this_day", f"{target.name}_days").alias(
                    f"visited_{target.name}"
                )
                for target in targets
            ],
        )
    )


def conversion_lag(
    events: DataFrame,
    campaigns: DataFrame,
    tracks: DataFrame,
    period: Period,
    max_lag: int = ATTRIBUTION_DAYS,
    stages: Stages = STAGES,
    targets: Sequence[Target] = TARGETS,
) -> DataFrame:
    """Count each group's openers by days from their first open to the first visit from that day."""
    if not 0 <= max_lag <= 31:
        raise ValueError(f"max_lag must be between 0 and 31 days, not {max_lag}")
    start = F.lit(period.start)
    openers = (
        get_stage_events(events, campaigns, period.days, stages, only=["opened"])
        .groupBy("user_id", *GROUP_COLUMNS)
        .agg(F.datediff(F.min("event_date"), start).alias("open_day"))
    )
    visitors = (
        get_target_views(tracks, period.days.widened(after=max_lag), targets)
        .groupBy("user_id")
        .agg(F.bit_or(bit_mask(F.datediff("day", start))).alias("visit_days"))
    )
    # After shifting out the days before the open, the lag is the number of trailing zero bits.
    shifted_mask = F.nullif(F.expr("shiftright(visit_days, open_day)"), F.lit(0))
    lag = F.bit_count(shifted_mask.bitwiseAND(-shifted_mask) - 1)
    by_lag = [
        F.struct(
            F.lit(lag_days).alias("lag_days"),
            F.count_if(F.col("lag") == lag_days).alias("converted"),
            F.count_if(F.col("lag") <= lag_days).alias("so_far"),
        )
        for lag_days in range(max_lag + 1)
    ]
    return (
        openers.join(visitors, "user_id", "left")
        .withColumn("lag", lag)
        .groupBy(*GROUP_COLUMNS)
        .agg(F.count("*").alias("openers"), F.array(*by_lag).alias("by_lag"))
        .select(*GROUP_COLUMNS, "openers", F.inline("by_lag"))
        .select(
            *GROUP_COLUMNS,
            "lag_days",
            "openers",
            "converted",
            percent("so_far", "openers").alias("cumulative_rate"),
        )
    )


def last_open_attribution(
    events: DataFrame,
    campaigns: DataFrame,
    tracks: DataFrame,
    period: Period,
    lookback_days: int = ATTRIBUTION_DAYS,
    stages: Stages = STAGES,
    targets: Sequence[Target] = TARGETS,
) -> DataFrame:
    """Attribute each target visit to the last campaign its user opened within ``lookback_days``.

    Ties between opens on the same day are broken by the smallest campaign ID.
    """
    opens = get_stage_events(
        events,
        campaigns,
        period.days.widened(before=lookback_days),
        stages,
        only=["opened"],
    ).select("user_id", F.col("event_date").alias("day"), "campaign_id")
    visited_targets = F.array(
        *[
            F.when(F.bool_or(F.col("target") == target.name), target.name)
            for target in targets
        ]
    )
    user_days = (
        opens.unionByName(
            get_target_views(tracks, period.days, targets), allowMissingColumns=True
        )
        .groupBy("user_id", "day")
        .agg(
            F.min("campaign_id").alias("campaign_id"), visited_targets.alias("visited")
        )
    )
    # Each window partition has at most one row per calendar day.
    window = (
        Window.partitionBy("user_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    current_open = F.when(
        F.col("campaign_id").isNotNull(), F.struct("campaign_id", "day")
    )
    last_open = F.last(current_open, ignorenulls=True).over(window)
    attributed = (
        user_days.withColumn("open", last_open)
        .withColumn(
            "open",
            F.when(F.datediff("day", "open.day") <= lookback_days, F.col("open")),
        )
        .select(
            "user_id",
            F.col("day").alias("visit_date"),
            F.explode("visited").alias("target"),
            "open.campaign_id",
            F.col("open.day").alias("open_date"),
        )
        .filter(F.col("target").isNotNull())
    )
    return attributed.join(broadcast_if_small(campaigns), "campaign_id", "left").select(
        "user_id", "visit_date", "target", "campaign_id", "flow", "open_date"
    )


def opener_visit_lift(
    events: DataFrame,
    campaigns: DataFrame,
    tracks: DataFrame,
    period: Period,
    stages: Stages = STAGES,
    targets: Sequence[Target] = TARGETS,
) -> DataFrame:
    """Return each group's visit rate lift of openers over non-openers, in percentage points."""
    flags = ["delivered", "opened"]
    recipients = (
        get_stage_events(events, campaigns, period.days, stages, only=flags)
        .groupBy("user_id", *GROUP_COLUMNS)
        .agg(*stage_reached_flags(flags))
        .filter("delivered")
    )
    views = get_target_views(tracks, period.days, targets)
    visitors = views.select("user_id").distinct().withColumn("visited", F.lit(True))
    opened = F.col("opened")
    visited = F.col("visited")
    openers = to_wide_decimal("openers")
    non_openers = to_wide_decimal("non_openers")
    lift_numerator = (
        F.col("opener_visitors") * non_openers - F.col("non_opener_visitors") * openers
    )
    return (
        recipients.join(visitors, "user_id", "left")
        .groupBy(*GROUP_COLUMNS)
        .agg(
            F.count_if(opened).alias("openers"),
            F.count_if(opened & visited).alias("opener_visitors"),
            F.count_if(~opened).alias("non_openers"),
            F.count_if(~opened & visited).alias("non_opener_visitors"),
        )
        .withColumn("lift_points", percent(lift_numerator, openers * non_openers))
    )


def campaign_same_day_revenue(
    events: DataFrame,
    campaigns: DataFrame,
    payments: DataFrame,
    period: Period,
    stages: Stages = STAGES,
) -> DataFrame:
    """Return each group's revenue from payments its openers made on the day of an open.

    A payment may be attributed to several groups.
    """
    open_days = (
        get_stage_events(events, campaigns, period.days, stages, only=["opened"])
        .select("user_id", F.col("event_date").alias("day"), *GROUP_COLUMNS)
        .distinct()
    )
    daily_payments = (
        payments.filter(
            period.days.contains("created_at") & F.col("user_id").isNotNull()
        )
        .groupBy("user_id", F.to_date("created_at").alias("day"))
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    return (
        open_days.join(daily_payments, ["user_id", "day"], "left")
        .groupBy("user_id", *GROUP_COLUMNS)
        .agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
        .groupBy(*GROUP_COLUMNS)
        .agg(
            F.count("*").alias("openers"),
            F.count("payments").alias("buyers"),
            F.coalesce(F.sum("payments"), F.lit(0)).alias("transactions"),
            F.sum("amount").cast("decimal(38,2)").alias("revenue"),
        )
    )
