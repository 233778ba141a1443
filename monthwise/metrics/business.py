"""Revenue metrics from payment transactions. Duplicates and refunds are included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.dates import (
    month_key,
    month_label,
    month_start,
    previous_month_value,
)
from monthwise.functions.numbers import exact_quotient, percent
from monthwise.operators.ordering import with_rank
from monthwise.period import TREND_MONTHS, DateRange, Period
from monthwise.sources.tables import literal_table

TOP_CATEGORIES = 10

# Display labels for the reporting month and the previous month.
CURRENT_LABEL = "Mes actual"
PREVIOUS_LABEL = "Mes anterior"


def _payment_aggregates(amount_alias: str = "revenue") -> list[Column]:
    return [
        F.count("*").alias("transactions"),
        F.sum("amount").cast("decimal(38,2)").alias(amount_alias),
    ]


def monthly_totals(payments: DataFrame) -> DataFrame:
    """Return ``transactions``, ``revenue`` and the count of non-null ``amounts`` per ``month``."""
    return (
        payments.filter(F.col("created_at").isNotNull())
        .groupBy(month_start("created_at").alias("month"))
        .agg(*_payment_aggregates(), F.count("amount").alias("amounts"))
    )


def monthly_revenue_mom(payments: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Compute the two :func:`revenue_mom` rows for each ``report_month`` in a single pass."""
    comparison_rows = [
        (period.start, label, month.start)
        for period in periods
        for label, month in ((CURRENT_LABEL, period), (PREVIOUS_LABEL, period.previous))
    ]
    schema = "report_month date, period string, month date"
    days = DateRange(min(periods).previous.start, max(periods).end)
    totals = monthly_totals(payments.filter(days.contains("created_at")))
    months = literal_table(payments.sparkSession, comparison_rows, schema)
    return months.join(totals, "month", "left").select(
        "report_month",
        "period",
        F.col("month").cast("string").alias("start_date"),
        F.last_day("month").cast("string").alias("end_date"),
        F.coalesce("transactions", F.lit(0)).alias("transactions"),
        "revenue",
        F.try_divide(F.col("revenue").cast("double"), "amounts").alias("avg_ticket"),
    )


def revenue_mom(payments: DataFrame, period: Period) -> DataFrame:
    """Compare transactions, revenue and average ticket month over month. Always two rows."""
    return monthly_revenue_mom(payments, [period]).drop("report_month")


def revenue_bridge(payments: DataFrame) -> DataFrame:
    """Break down each month's revenue change by user movement type.

    Users who paid in the current or previous month are classified as ``new``, ``returned``,
    ``lost``, ``grew``, ``shrank`` or ``flat``. Payments with a null user are ``anonymous``, so the
    movements sum to the total change. Months with no payments are omitted.

    Payments are pre-aggregated per user and month before the shuffle. This avoids skew, since
    high-volume accounts and the null user are each reduced to one row per month.
    """
    user_window = Window.partitionBy("user_id").orderBy("month")
    month = F.col("month")
    zero = F.lit(0)
    revenue = F.col("revenue")
    prev_revenue = F.col("prev_revenue")
    movement = (
        F.when(F.col("is_first"), "new")
        .when(prev_revenue.isNull(), "returned")
        .when(revenue > prev_revenue, "grew")
        .when(revenue < prev_revenue, "shrank")
        .otherwise("flat")
    )

    def build_state(*values: Column) -> Column:
        names = ("month", "movement", "revenue", "prev_revenue")
        return F.struct(*[value.alias(name) for value, name in zip(values, names)])

    active = build_state(month, movement, revenue, F.coalesce(prev_revenue, zero))
    churned = build_state(F.add_months(month, 1), F.lit("lost"), zero, revenue)
    states = F.when(F.col("stays"), F.array(active)).otherwise(F.array(active, churned))
    movement_label = F.when(F.col("user_id").isNull(), "anonymous").otherwise(
        F.col("movement")
    )
    measures = {
        "revenue": revenue,
        "prev_revenue": prev_revenue,
        "revenue_change": revenue - prev_revenue,
    }
    return (
        payments.filter(F.col("created_at").isNotNull())
        .groupBy("user_id", month_start("created_at").alias("month"))
        .agg(F.coalesce(F.sum("amount"), zero).alias("revenue"))
        .select(
            "*",
            previous_month_value("revenue", user_window).alias("prev_revenue"),
            F.lag(month).over(user_window).isNull().alias("is_first"),
            (F.lead(month).over(user_window) == F.add_months(month, 1)).alias("stays"),
        )
        .select("user_id", F.inline(states))
        .withColumn("is_active", F.col("movement") != "lost")
        .groupBy(month, movement_label.alias("movement"))
        .agg(
            F.count("user_id").alias("users"),
            *[
                F.sum(value).cast("decimal(38,2)").alias(name)
                for name, value in measures.items()
            ],
            F.bool_or("is_active").alias("is_active"),
        )
        .withColumn(
            "has_payments", F.bool_or("is_active").over(Window.partitionBy(month))
        )
        .filter("has_payments")
        .select(month_key(month).alias("month"), "movement", "users", *measures)
    )


def daily_totals(payments: DataFrame) -> DataFrame:
    """Return the transaction count and amount for each day with payments. Supports streaming."""
    return (
        payments.filter(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(*_payment_aggregates("amount"))
    )


def daily_transactions(payments: DataFrame, period: Period) -> DataFrame:
    """Return :func:`daily_totals` for one month, sorted by day in ascending order."""
    return daily_totals(payments.filter(period.days.contains("created_at"))).orderBy(
        "day"
    )


def daily_category_figures(payments: DataFrame, period: Period) -> DataFrame:
    """Return transactions, revenue and average ticket (rounded to cents) per day and category."""
    avg_ticket = exact_quotient(F.sum("amount"), F.count("amount"), 2, half_even=True)
    return (
        payments.filter(period.days.contains("created_at"))
        .groupBy(F.to_date("created_at").alias("day"), "category")
        .agg(*_payment_aggregates(), avg_ticket.alias("avg_ticket"))
    )


def _revenue_sort_order() -> list[Column]:
    return [F.desc_nulls_last("revenue"), F.asc_nulls_first("category")]


def _rank_categories(payments: DataFrame) -> DataFrame:
    totals = payments.groupBy(month_start("created_at").alias("month"), "category").agg(
        *_payment_aggregates()
    )
    return with_rank(totals, ["month"], _revenue_sort_order(), totals=["transactions"])


def monthly_top_categories(
    payments: DataFrame, days: DateRange, top: int = TOP_CATEGORIES
) -> DataFrame:
    """Return each month's top categories by revenue, with their share of its transactions."""
    return (
        _rank_categories(payments.filter(days.contains("created_at")))
        .filter(F.col("rank_no") <= top)
        .select(
            "month",
            "rank_no",
            "category",
            "transactions",
            "revenue",
            percent("transactions", "transactions_total", 2).alias("pct_transactions"),
        )
    )


def top_categories(
    payments: DataFrame, period: Period, top: int = TOP_CATEGORIES
) -> DataFrame:
    """Compute :func:`monthly_top_categories` for one month as a lazy, single-scan plan.

    The monthly total is a rollup row sorted ahead of the top categories, so the unpartitioned
    window processes at most ``top + 1`` rows.
    """
    sort_order = [F.desc("is_total"), *_revenue_sort_order()]
    rank_window = Window.orderBy(*sort_order)
    return (
        payments.filter(period.days.contains("created_at"))
        .groupBy("category")
        .agg(*_payment_aggregates())
        .rollup("category")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.max("revenue").alias("revenue"),
            F.grouping("category").alias("is_total"),
        )
        .orderBy(*sort_order)
        .limit(top + 1)
        .withColumns(
            {
                "rank_no": F.row_number().over(rank_window) - 1,
                "total": F.first("transactions").over(rank_window),
            }
        )
        .filter(F.col("rank_no") > 0)
        .select(
            "rank_no",
            "category",
            "transactions",
            "revenue",
            percent("transactions", "total", 2).alias("pct_transactions"),
        )
    )


def category_rank_changes(payments: DataFrame, top: int = TOP_CATEGORIES) -> DataFrame:
    """Return each month's top categories with their rank and revenue in the previous month."""
    category_window = Window.partitionBy("category").orderBy("month")
    return (
        _rank_categories(payments.filter(F.col("created_at").isNotNull()))
        .select(
            month_key("month").alias("month"),
            "rank_no",
            "category",
            "revenue",
            previous_month_value("rank_no", category_window).alias("prev_rank_no"),
            previous_month_value("revenue", category_window).alias("prev_revenue"),
        )
        .filter(F.col("rank_no") <= top)
    )


def period_calendar(
    df: DataFrame, time_col: str, trend_months: int = TREND_MONTHS
) -> DataFrame:
    """Return current and previous month bounds and trend start dates for each month with data."""
    start = F.col("start_date")
    end = F.last_day("start_date")
    return (
        df.filter(F.col(time_col).isNotNull())
        .select(month_start(time_col).alias("start_date"))
        .distinct()
        .select(
            month_key(start).alias("report_month"),
            start,
            end.alias("end_date"),
            F.add_months(start, -1).alias("prev_start_date"),
            F.date_sub(start, 1).alias("prev_end_date"),
            F.add_months(end, 1 - trend_months).alias("campaign_trend_start"),
            F.add_months(start, 1 - trend_months).alias("effort_trend_start"),
            month_label(month_key(start)).alias("label"),
        )
    )
