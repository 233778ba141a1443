"""Funnels whose steps span multiple tables, such as page views followed by a payment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.dates import month_key, month_start
from monthwise.operators.chains import find_shortest_chains
from monthwise.operators.histograms import describe_histogram
from monthwise.operators.presentation import union_tables
from monthwise.period import DateRange
from monthwise.sources.tables import literal_table

# The user ID and event timestamp columns of each event table.
EVENT_COLUMNS_BY_TABLE = {
    "page_tracks": ("usr.user_id", "tracked_at"),
    "payment_transactions": ("user_id", "created_at"),
    "support_tickets": ("user_id", "created_at"),
    "nps_responses": ("user_id", "response_date"),
}


@dataclass(frozen=True)
class Step:
    """A funnel step, matched by the rows of ``table`` that satisfy the SQL ``condition``."""

    name: str
    table: str
    condition: str = "true"

    def __post_init__(self) -> None:
        if self.table not in EVENT_COLUMNS_BY_TABLE:
            raise ValueError(
                f"a step reads one of {', '.join(EVENT_COLUMNS_BY_TABLE)}, not {self.table}"
            )


def _collect_step_events(
    tables: Mapping[str, DataFrame], steps: Sequence[Step], days: DateRange
) -> DataFrame:
    """Return ``user_id``, ``moment`` and per-step match flags (``meets``), scanning each table once."""

    def select_events(table: str) -> DataFrame:
        user_col, time_col = EVENT_COLUMNS_BY_TABLE[table]
        step_matches = [
            F.expr(step.condition if step.table == table else "false") for step in steps
        ]
        return (
            tables[table]
            .filter(
                days.contains(time_col)
                & F.col(user_col).isNotNull()
                & reduce(or_, step_matches)
            )
            .select(user_col, time_col, F.array(*step_matches))
            .toDF("user_id", "moment", "meets")
        )

    return union_tables(
        [select_events(table) for table in dict.fromkeys(step.table for step in steps)]
    )


def journey_times(
    tables: Mapping[str, DataFrame],
    steps: Sequence[Step],
    days: DateRange,
    max_duration: timedelta,
) -> DataFrame:
    """Return the shortest journey duration (``micros``) per ``month``, ``user_id`` and ``step_no``.

    A journey completes the steps in order at increasing timestamps, with at most ``max_duration``
    between the first and last. It starts within ``days`` and is attributed to its start month, even
    if it ends in a later one. Duplicate rows and rows with a null user or timestamp have no effect.

    Each event is replicated only to the months whose journeys it can continue. There is no
    self-join, and skew is handled by splitting a high-volume user's timeline across tasks.
    """
    if not steps or max_duration < timedelta(0):
        raise ValueError(
            "a journey needs a step, and an allowance that is not negative"
        )
    scan_range = DateRange(days.start, days.end + timedelta(days=max_duration.days + 1))
    event_time = F.col("moment")
    month = F.col("month")
    earliest_month = month_start(event_time - F.lit(max_duration))
    candidate_months = F.sequence(
        earliest_month, month_start(event_time), F.expr("INTERVAL 1 MONTH")
    )
    events = (
        _collect_step_events(tables, steps, scan_range)
        .withColumn("month", F.explode(candidate_months))
        .filter(month.between(days.start.replace(day=1), days.end))
    )
    first_step, *later_steps = (F.col("meets")[n] for n in range(len(steps)))
    is_start = first_step & days.contains("moment") & (month == month_start(event_time))
    chains = find_shortest_chains(
        events, ["month", "user_id"], "moment", [is_start, *later_steps]
    )
    return chains.filter(F.col("micros") <= max_duration // timedelta.resolution)


def journey_funnel(
    tables: Mapping[str, DataFrame],
    steps: Sequence[Step],
    days: DateRange,
    max_duration: timedelta,
) -> DataFrame:
    """Aggregate :func:`journey_times` into users, conversion rates and median time per month and step.

    Every month and step has a row. The median is exact, and a rate with a zero denominator is null.
    """
    keys = ["month", "step_no"]
    durations = journey_times(tables, steps, days, max_duration)
    stats = describe_histogram(
        durations.groupBy(*keys, "micros").count(), keys, "micros", "count"
    )
    grid_rows = [
        (period.start, n, step.name)
        for period in days.months
        for n, step in enumerate(steps, 1)
    ]
    grid = literal_table(
        durations.sparkSession, grid_rows, "month date, step_no int, step string"
    )
    users = F.coalesce("size", F.lit(0))
    step_window = Window.partitionBy("month").orderBy("step_no")
    return grid.join(stats, keys, "left").select(
        month_key("month").alias("start_month"),
        "step_no",
        "step",
        users.alias("users"),
        F.try_divide(100 * users, F.first(users).over(step_window)).alias(
            "pct_of_first"
        ),
        F.try_divide(100 * users, F.lag(users).over(step_window)).alias(
            "pct_of_previous"
        ),
        ((F.col("lower_middle") + F.col("upper_middle")) / 2e6).alias("median_seconds"),
    )
