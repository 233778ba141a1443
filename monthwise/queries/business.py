"""Queries on payment transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.metrics import business
from monthwise.operators import presentation
from monthwise.period import Period
from monthwise.plans.custom import Metric, run_metric, make_sql_metric
from monthwise.queries.settings import REPORT_MONTH
from monthwise.sources.tables import read_table

PAYMENTS = "payment_transactions"

# Example analyst query. Dates are parameterized, so it can run for any month.
CATEGORY_COMPARISON = """
SELECT :year AS report_year,
       :month AS report_month,
       category,
       count_if(date(created_at) >= :start_date) AS transactions,
       CAST(sum(amount) FILTER (WHERE date(created_at) >= :start_date) AS DECIMAL(38, 2))
           AS revenue,
       count_if(date(created_at) <= :prev_end_date) AS prev_transactions,
       CAST(sum(amount) FILTER (WHERE date(created_at) <= :prev_end_date) AS DECIMAL(38, 2))
           AS prev_revenue
FROM IDENTIFIER(:namespace || '.payment_transactions')
WHERE date(created_at) >= :prev_start_date AND date(created_at) <= :end_date
GROUP BY category
"""


def revenue_mom(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Compare transaction count, revenue and average ticket size month over month."""
    return business.revenue_mom(read_table(spark, source, PAYMENTS), period)


def revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Break down monthly revenue change by new, returning, growing, shrinking and churned users."""
    return business.revenue_bridge(read_table(spark, source, PAYMENTS))


def top_categories(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return the month's top ten categories by revenue."""
    return business.top_categories(read_table(spark, source, PAYMENTS), period)


def daily_transactions(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return the daily transaction count and total amount for the month."""
    return business.daily_transactions(read_table(spark, source, PAYMENTS), period)


def category_rank_moves(spark: SparkSession, source: str) -> DataFrame:
    """Return each month's top ten categories with their rank in the previous month."""
    return business.category_rank_changes(read_table(spark, source, PAYMENTS))


def period_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Return the date bounds, trend start dates and label of every month with payments."""
    return business.period_calendar(read_table(spark, source, PAYMENTS), "created_at")


def format_cells(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Format the month's metrics per day and category as display strings."""
    metrics_df = business.daily_category_figures(
        read_table(spark, source, PAYMENTS), period
    )
    return presentation.format_cells(metrics_df, keep=["day", "category"]).drop(
        "day_text"
    )


def period_sql(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    statement: str = CATEGORY_COMPARISON,
) -> DataFrame:
    """Run parameterized SQL on payments; defaults to a month-over-month category comparison."""
    return run_metric(spark, source, period, make_sql_metric(statement, [PAYMENTS]))


def open_items(
    spark: SparkSession, source: str, period: Period
) -> list[tuple[str, DataFrame]]:
    """Return two metric blocks: monthly refunds by category and unresolved tickets by reason."""
    in_month = period.days.contains("created_at")
    row_count = F.count("*").alias("row_count")
    refunds_df = (
        read_table(spark, source, PAYMENTS)
        .filter(in_month & (F.col("amount") < 0))
        .groupBy(F.col("category").alias("label"))
        .agg(row_count, F.sum("amount").cast("decimal(38,2)").alias("amount"))
    )
    unresolved_df = (
        read_table(spark, source, "support_tickets")
        .filter(in_month & F.col("resolution_time_hours").isNull())
        .groupBy(F.col("reason").alias("label"))
        .agg(row_count, F.to_date(F.min("created_at")).alias("oldest_day"))
    )
    return [("refunds", refunds_df), ("unresolved", unresolved_df)]


def custom_metric(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    metric: Metric = open_items,
) -> DataFrame:
    """Run a user-defined metric and return one DataFrame; defaults to ``open_items``."""
    return run_metric(spark, source, period, metric)
