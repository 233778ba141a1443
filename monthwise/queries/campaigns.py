"""Queries on campaign message events and conversion attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.metrics import attribution, campaigns
from monthwise.models import propensity
from monthwise.period import TREND_MONTHS, Period
from monthwise.plans.messages import RecipientStates, load_message_events
from monthwise.queries.settings import REPORT_MONTH, resolve_output_folder
from monthwise.sources.stored import store
from monthwise.sources.tables import read_table, read_tables


def _read_message_tables(
    spark: SparkSession, source: str, *others: str
) -> list[DataFrame]:
    return read_tables(spark, source, "message_events", "campaigns", *others)


def campaign_funnel(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Count users by stage (sent, delivered, opened, same-day conversion) per campaign group."""
    return attribution.campaign_funnel(
        *_read_message_tables(spark, source, "page_tracks"), period
    )


def campaign_funnel_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the funnel for every month, with the month-over-month change in openers."""
    return attribution.campaign_funnel_history(
        *_read_message_tables(spark, source, "page_tracks")
    )


def campaign_trend(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return six months of user counts per stage and open rates, by country and channel."""
    date_range = period.trailing_months(TREND_MONTHS)
    return campaigns.campaign_trend(*_read_message_tables(spark, source), date_range)


def campaign_trend_whole_months(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return the campaign trend over six full calendar months, so all months are comparable."""
    return campaigns.campaign_trend(
        *_read_message_tables(spark, source), period.whole_months(TREND_MONTHS)
    )


def series_matrix(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Densify the trend's open rates to one row per month and series, for a bar chart."""
    return campaigns.densify_trend(campaign_trend(spark, source, period))


def campaign_activity(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Summarize the month's activity per campaign.

    Use this to find campaigns with no events and active ones missing from the campaigns table.
    """
    return campaigns.campaign_activity(*_read_message_tables(spark, source), period)


def campaign_reach_rollup(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return exact distinct-user subtotals over six months, by month, country and channel."""
    return campaigns.campaign_reach_rollup(*_read_message_tables(spark, source), period)


def campaign_stage_patterns(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Count users per campaign group and stage combination, to show drop-off and lost receipts."""
    return campaigns.campaign_stage_patterns(
        *_read_message_tables(spark, source), period
    )


def campaign_audience_overlap(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Count the users reached by both campaigns in each pair, to find overlapping audiences."""
    return campaigns.campaign_audience_overlap(
        *_read_message_tables(spark, source), period
    )


def same_day_attribution(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Flag same-day visits to each target page for every user and open date."""
    return attribution.same_day_attribution(
        *_read_message_tables(spark, source, "page_tracks"), period
    )


def conversion_lag(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return the distribution of days from a user's first open to a target page visit."""
    return attribution.conversion_lag(
        *_read_message_tables(spark, source, "page_tracks"), period
    )


def last_open_attribution(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Attribute each target page visit to the campaign the user opened most recently."""
    return attribution.last_open_attribution(
        *_read_message_tables(spark, source, "page_tracks"), period
    )


def opener_visit_lift(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Compute the lift in target page visit rate for openers over non-openers."""
    return attribution.opener_visit_lift(
        *_read_message_tables(spark, source, "page_tracks"), period
    )


def campaign_same_day_revenue(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Sum revenue per campaign group from payments made on the same day as an open."""
    tables = _read_message_tables(spark, source, "payment_transactions")
    return attribution.campaign_same_day_revenue(*tables, period)


def open_propensity(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Predict the open probability of the month's recipients based on earlier months."""
    return propensity.predict_open_propensity(
        *_read_message_tables(spark, source), period
    )


def approx_campaign_reach(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write daily user sketches per stage and estimate monthly reach from the sketches alone."""
    sketches_df = campaigns.build_daily_reach_sketches(
        *_read_message_tables(spark, source)
    )
    stored_df = store(
        sketches_df, resolve_output_folder(spark, output, "reach-sketches")
    )
    return campaigns.approx_monthly_reach(stored_df)


def message_events_daily_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load raw message events into a cleaned daily table and return reconciliation counts."""
    events_df = read_table(spark, source, "message_events")
    return load_message_events(
        events_df, resolve_output_folder(spark, output, "message-events")
    )


def recipient_state_merge(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Upsert recipient state from the batches loaded before, during and after the month.

    The month's batch is merged again at the end to simulate a retry.
    """
    events_df, campaigns_df = _read_message_tables(spark, source)
    states = RecipientStates(
        spark, resolve_output_folder(spark, output, "recipient-states")
    )
    in_month = period.days.contains("loaded_at")
    load_date = F.to_date("loaded_at")
    for batch_filter in (
        load_date < period.start,
        in_month,
        load_date > period.end,
        in_month,
    ):
        states.merge(events_df.filter(batch_filter), campaigns_df)
    return states.table.read()
