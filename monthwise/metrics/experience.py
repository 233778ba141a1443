"""Customer experience metrics: support tickets and Net Promoter Score (NPS)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.dates import month_key, month_start, previous_month_value
from monthwise.functions.numbers import finite_or_null, percent, ratio, to_wide_decimal
from monthwise.functions.scores import DETRACTOR, PASSIVE, PROMOTER, nps_class
from monthwise.metrics.business import monthly_totals
from monthwise.operators.histograms import describe_histogram
from monthwise.operators.ordering import with_running_totals, get_latest_rows, with_rank
from monthwise.operators.presentation import union_tables
from monthwise.operators.sessions import views_to_spans, merge_spans
from monthwise.period import DateRange, Period, in_date_range
from monthwise.sources.tables import literal_table

RECENT_DAYS = 30
_TIMELINE_BUCKETS = 256

# Sort order for deduplicating tickets: the latest load wins, and the other columns break ties.
TICKET_PRECEDENCE = (
    "loaded_at",
    "resolution_time_hours",
    "reason",
    "created_at",
    "user_id",
)


def monthly_tickets_by_reason(
    tickets: DataFrame, days: DateRange | None = None
) -> DataFrame:
    """Return ticket count, share and mean resolution time per month and reason, ranked by count."""
    reason_stats = (
        tickets.filter(in_date_range("created_at", days))
        .groupBy(month_start("created_at").alias("month"), "reason")
        .agg(
            F.count("*").alias("tickets"),
            F.avg(finite_or_null("resolution_time_hours")).alias("hours"),
        )
    )
    order_by = [F.desc("tickets"), F.asc_nulls_first("reason")]
    return with_rank(reason_stats, ["month"], order_by, totals=["tickets"]).select(
        "month",
        "rank_no",
        "reason",
        "tickets",
        percent("tickets", "tickets_total", 2).alias("pct_total"),
        # The inner round removes floating-point error, which could flip a mean on a rounding tie.
        F.round(F.round("hours", 10), 1).alias("avg_resolution_hours"),
    )


def tickets_by_reason(tickets: DataFrame, period: Period) -> DataFrame:
    """Return :func:`monthly_tickets_by_reason` for a single month."""
    return (
        monthly_tickets_by_reason(tickets, period.days).drop("month").orderBy("rank_no")
    )


def daily_tickets(tickets: DataFrame) -> DataFrame:
    """Count tickets per day and reason. A null day or reason forms its own group."""
    grouped = tickets.groupBy(F.to_date("created_at").alias("day"), "reason")
    return grouped.agg(F.count("*").alias("tickets"))


def current_tickets(tickets: DataFrame) -> DataFrame:
    """Deduplicate by ``ticket_id``, keeping the latest version of each ticket."""
    return get_latest_rows(tickets, ["ticket_id"], TICKET_PRECEDENCE)


def ticket_resolution_times(tickets: DataFrame, period: Period) -> DataFrame:
    """Return the month's ticket count, open count and median resolution minutes per reason.

    Unlike the ticket card, this deduplicates tickets to their latest version and uses the median,
    which is robust to outliers. Negative and non-finite durations are invalid and are excluded from
    the median. The median is exact: durations are not rounded.
    """
    hours = F.col("resolution_time_hours")
    histogram = (
        current_tickets(tickets)
        .filter(period.days.contains("created_at"))
        .select(
            "reason", hours, F.when(hours >= 0, finite_or_null(hours)).alias("hours")
        )
        .groupBy("reason", "hours")
        .agg(
            F.count("hours").alias("timed"),
            F.count("*").alias("tickets"),
            F.count_if(hours.isNull()).alias("still_open"),
        )
    )
    count_aggs = [F.sum(name).alias(name) for name in ("tickets", "still_open")]
    median = (F.col("lower_middle") / 2 + F.col("upper_middle") / 2) * 60
    return describe_histogram(
        histogram, ["reason"], "hours", "timed", *count_aggs
    ).select("reason", "tickets", "still_open", median.alias("median_minutes"))


def _class_counts() -> list[Column]:
    """Return aggregate expressions for the total ``responses`` and the count in each NPS class."""
    classes = (PROMOTER, PASSIVE, DETRACTOR)
    class_aggs = [
        F.count_if(nps_class("score") == label).alias(f"{label}s") for label in classes
    ]
    return [F.count("*").alias("responses"), *class_aggs]


def _net_promoters() -> Column:
    return F.col("promoters") - F.col("detractors")


def _nps() -> Column:
    return percent(_net_promoters(), "responses").alias("nps")


def _nps_card_columns() -> list[Column]:
    classes = ("promoters", "passives", "detractors")
    shares = [percent(name, "responses").alias(f"pct_{name}") for name in classes]
    return [F.coalesce("responses", F.lit(0)).alias("responses"), *shares, _nps()]


def _monthly_class_counts(responses: DataFrame) -> DataFrame:
    return (
        responses.filter(F.col("response_date").isNotNull())
        .groupBy(month_start("response_date").alias("month"))
        .agg(*_class_counts())
    )


def nps(responses: DataFrame, period: Period) -> DataFrame:
    """Return one row with the month's class shares and NPS, null if there are no responses."""
    month_responses = responses.filter(period.days.contains("response_date"))
    return month_responses.agg(*_class_counts()).select(*_nps_card_columns())


def monthly_nps(responses: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Compute :func:`nps` for several months in a single pass, returning one row per month."""
    days = DateRange.covering(periods)
    months = literal_table(
        responses.sparkSession, [(p.start,) for p in periods], "month date"
    )
    counts = _monthly_class_counts(responses.filter(days.contains("response_date")))
    return months.join(counts, "month", "left").select("month", *_nps_card_columns())


def nps_history(responses: DataFrame) -> DataFrame:
    """Return class counts and NPS for every month with responses. Supports streaming input."""
    counts = _monthly_class_counts(responses)
    return counts.withColumn("month", month_key("month")).select("*", _nps())


def nps_mom(responses: DataFrame, period: Period) -> DataFrame:
    """Return one row with the month-over-month NPS comparison."""
    counts = _monthly_class_counts(
        responses.filter(period.whole_months(2).contains("response_date"))
    )

    def sum_for_month(month: Period, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("month") == month.start, value)), F.lit(0))

    size = to_wide_decimal("responses")
    prev_size = to_wide_decimal("prev_responses")
    change = percent(
        F.col("net") * prev_size - F.col("prev_net") * size, size * prev_size
    )
    return counts.agg(
        sum_for_month(period, _net_promoters()).alias("net"),
        sum_for_month(period.previous, _net_promoters()).alias("prev_net"),
        sum_for_month(period.previous, F.col("responses")).alias("prev_responses"),
        sum_for_month(period, F.col("responses")).alias("responses"),
    ).select(
        "responses",
        percent("net", "responses").alias("nps"),
        "prev_responses",
        percent("prev_net", "prev_responses").alias("prev_nps"),
        change.alias("nps_change"),
    )


def _recent_ticket_bounds(tickets: DataFrame, lookback: timedelta) -> DataFrame:
    """Return the start (``sign`` -1) and end (+1) of each interval when a user has a recent ticket.

    Bounds are emitted per reason. They are also emitted across all reasons, with the signs inverted
    and ``had_ticket`` set to false.
    """
    keys = ["user_id", "had_ticket", "reason"]
    ticket_events = (
        tickets.filter(F.col("user_id").isNotNull())
        .withColumn("had_ticket", F.explode(F.lit([True, False])))
        .withColumn("reason", F.when(F.col("had_ticket"), F.col("reason")))
    )
    sign = F.when(F.col("had_ticket"), 1).otherwise(-1)
    expiry = F.col("session_end") + F.lit(lookback + timedelta.resolution)
    bounds = F.array(
        F.struct(F.col("session_start").alias("moment"), (-sign).alias("sign")),
        F.struct(expiry.alias("moment"), sign.alias("sign")),
    )
    intervals = merge_spans(
        views_to_spans(ticket_events, keys, "created_at"), keys, lookback
    )
    return intervals.select(*keys, F.inline(bounds))


def nps_by_ticket_reason(
    responses: DataFrame,
    tickets: DataFrame,
    period: Period,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Return the month's NPS by recent ticket reason, and for respondents with no recent ticket.

    Joining responses to tickets would fan out for high-volume accounts, so this uses running totals
    over a timeline instead. The response count in a recent-ticket interval is the running total at
    its end minus the total at its start. Responses outside all intervals form the no-ticket group.
    """
    recent_tickets = tickets.filter(
        period.days.widened(before=recent_days).contains("created_at")
    )
    response_counts = (
        responses.filter(period.days.contains("response_date"))
        .groupBy("user_id", F.col("response_date").alias("moment"))
        .agg(*_class_counts())
    )
    count_cols = ["responses", "promoters", "detractors"]
    timelines = (
        union_tables(
            [
                _recent_ticket_bounds(recent_tickets, timedelta(days=recent_days)),
                response_counts,
            ]
        ).fillna({"had_ticket": False, "sign": 0} | dict.fromkeys(count_cols, 0))
        # Users can share a hash bucket, sorted by user, since only running-total differences matter.
        .withColumn("timeline", F.pmod(F.xxhash64("user_id"), F.lit(_TIMELINE_BUCKETS)))
    )
    # Interval bounds sort before responses with the same timestamp.
    order_by = ["user_id", "moment", F.col("sign") == 0, "reason"]
    totals = [
        F.sum(F.col(name) + F.col("sign") * to_wide_decimal(f"{name}_before"))
        for name in count_cols
    ]
    return (
        with_running_totals(timelines, ["timeline"], order_by, count_cols)
        .groupBy("had_ticket", "reason")
        .agg(
            *[total.cast("long").alias(name) for name, total in zip(count_cols, totals)]
        )
        .filter(F.col("responses") > 0)
        .select("*", _nps())
    )


def kpi_history(
    payments: DataFrame, tickets: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return one scorecard row per month with revenue, revenue growth, ticket rate and NPS."""
    ticket_counts = (
        tickets.filter(F.col("created_at").isNotNull())
        .groupBy(month_start("created_at").alias("month"))
        .agg(F.count("*").alias("tickets"))
    )
    count_cols = ("transactions", "tickets", "responses", "promoters", "detractors")
    monthly_kpis = (
        union_tables(
            [monthly_totals(payments), ticket_counts, _monthly_class_counts(responses)]
        )
        .groupBy("month")
        .agg(
            F.max("revenue").alias("revenue"),
            *[F.coalesce(F.max(name), F.lit(0)).alias(name) for name in count_cols],
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    prev_revenue = previous_month_value("revenue", Window.orderBy("month"))
    return monthly_kpis.withColumn(
        "base", F.when(prev_revenue > 0, prev_revenue)
    ).select(
        month_key("month").alias("month"),
        "transactions",
        "revenue",
        percent(F.col("revenue") - F.col("base"), "base").alias("revenue_growth"),
        "tickets",
        ratio("tickets", "transactions", factor=1000).alias("tickets_per_thousand"),
        F.col("responses").alias("nps_responses"),
        _nps(),
    )


def duplicate_impact(
    payments: DataFrame, tickets: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compare each month's headline KPIs before and after deduplication."""
    kpi_cols = ("transactions", "revenue", "tickets", "nps")
    reported = kpi_history(payments, tickets, responses).select("month", *kpi_cols)
    deduplicated = kpi_history(
        payments.drop("loaded_at").distinct(),
        current_tickets(tickets),
        responses.drop("loaded_at").distinct(),
    ).select("month", *[F.col(name).alias(f"{name}_once") for name in kpi_cols])
    comparison_cols = [column for name in kpi_cols for column in (name, f"{name}_once")]
    return (
        reported.join(deduplicated, "month", "left")
        .fillna(0, ["transactions_once", "tickets_once"])
        .select("month", *comparison_cols)
    )
