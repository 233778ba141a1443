"""Propensity model for the probability that a recipient opens a campaign's message."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.dates import month_start
from monthwise.metrics.campaigns import (
    STAGES,
    Stages,
    stage_reached_flags,
    get_stage_events,
)
from monthwise.period import Period
from monthwise.runtime.folders import materialize
from monthwise.runtime.sizing import broadcast_if_small

# Open rates are estimated hierarchically, from the coarsest of these groupings to the finest.
RATE_LEVELS = (["channel"], ["channel", "flow"], ["channel", "flow", "campaign_id"])

# Weight, in deliveries, of the coarser estimate when it is used as the prior for a finer one.
PRIOR_DELIVERIES = 50

# Prior variance of the per-user random effect, in log-odds.
USER_VARIANCE = 1.0

# Expectations and variances are summed in fixed point so the result is independent of row order.
_FIXED_POINT_SCALE = 1_000_000


def _get_recipients(
    events: DataFrame, campaigns: DataFrame, stages: Stages
) -> DataFrame:
    """Return one row per campaign, user and month with a delivery, with that month's ``opened``."""
    stage_names = ["delivered", "opened"]
    return (
        get_stage_events(events, campaigns, stages=stages, only=stage_names)
        .groupBy("user_id", "campaign_id", month_start("event_date"))
        .agg(*stage_reached_flags(stage_names))
        .filter("delivered")
        .select("campaign_id", "user_id", "opened")
    )


def _smoothed_campaign_rates(history: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Estimate each campaign's open ``rate``, shrunk towards the rate of similar campaigns."""
    totals = history.groupBy("campaign_id").agg(
        F.count("*").alias("deliveries"), F.count_if("opened").alias("opens")
    )
    # These windows are small: they hold only one row per campaign in ``campaigns``.
    global_window = Window.partitionBy()
    rate = (F.sum("opens").over(global_window) + 1) / (
        F.sum("deliveries").over(global_window) + 2
    )
    for level_window in map(Window.partitionBy, RATE_LEVELS):
        opens = F.sum("opens").over(level_window)
        deliveries = F.sum("deliveries").over(level_window)
        rate = (opens + PRIOR_DELIVERIES * rate) / (deliveries + PRIOR_DELIVERIES)
    campaign_totals = campaigns.join(totals, "campaign_id", "left").fillna(
        0, ["deliveries", "opens"]
    )
    return campaign_totals.select("campaign_id", rate.alias("rate"))


def predict_open_propensity(
    events: DataFrame, campaigns: DataFrame, period: Period, stages: Stages = STAGES
) -> DataFrame:
    """Predict ``open_probability`` for the month's recipients, training on earlier months only.

    The log-odds are the logit of the campaign's rate plus a per-user effect, which grows with the
    user's actual opens minus those expected from the campaign rates. The effect is 0 for new users.
    """
    past_events = events.filter(F.col("event_date") < period.start)
    history = materialize(_get_recipients(past_events, campaigns, stages))
    rates = broadcast_if_small(
        materialize(_smoothed_campaign_rates(history, campaigns))
    )

    rate = F.col("rate")
    expected_opens = (
        F.sum((rate * _FIXED_POINT_SCALE).cast("long")) / _FIXED_POINT_SCALE
    )
    variance = (
        F.sum((rate * (1 - rate) * _FIXED_POINT_SCALE).cast("long"))
        / _FIXED_POINT_SCALE
    )
    user_effect = (F.count_if("opened") - expected_opens) / (
        variance + 1 / USER_VARIANCE
    )
    users = (
        history.join(rates, "campaign_id")
        .groupBy("user_id")
        .agg(user_effect.alias("lean"))
    )

    log_odds = F.log(rate / (1 - rate)) + F.coalesce("lean", F.lit(0.0))
    return (
        _get_recipients(
            events.filter(period.days.contains("event_date")), campaigns, stages
        )
        .join(users, "user_id", "left")
        .join(rates, "campaign_id")
        .withColumn("open_probability", 1 / (1 + F.exp(-log_odds)))
        .select("campaign_id", "user_id", "opened", "open_probability")
    )
