"""Daily support queue metrics: tickets opened, tickets resolved and the remaining backlog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from monthwise.functions.dates import time_bucket
from monthwise.functions.numbers import finite_or_null
from monthwise.metrics.experience import current_tickets
from monthwise.period import DateRange

# Ages, in days, at which an open ticket moves into the next age bucket.
AGE_BUCKET_BOUNDS = (1, 3, 7, 30)

_SECONDS_PER_DAY = 24 * 3600

# Exceeds any valid date range, but is small enough not to overflow when converted to seconds.
_MAX_RESOLUTION_HOURS = 1e9


def _days_to_resolve() -> Column:
    """Return the calendar days from a ticket's creation to its resolution; null if unresolved."""
    hours = finite_or_null("resolution_time_hours")
    bounded_hours = F.when(hours < 0, 0.0).when(hours < _MAX_RESOLUTION_HOURS, hours)
    since_midnight = F.pmod(
        time_bucket("created_at", timedelta(seconds=1)), F.lit(_SECONDS_PER_DAY)
    )
    seconds = since_midnight + F.round(bounded_hours * 3600).cast("long")
    return F.call_function("div", seconds, F.lit(_SECONDS_PER_DAY))


def _with_created_day(tickets: DataFrame, days: DateRange) -> DataFrame:
    """Return current tickets with ``created``, the creation day's offset from ``days.start``."""
    created = F.datediff("created_at", F.lit(days.start)).cast("long")
    return current_tickets(tickets).withColumn("created", created)


def _group_by_day(
    deltas: DataFrame, keys: Sequence[str], days: DateRange
) -> GroupedData:
    day_no = F.greatest("day_no", F.lit(-1)).cast("int").alias("day_no")
    return deltas.filter(F.col("day_no") <= (days.end - days.start).days).groupBy(
        *keys, day_no
    )


def _forward_fill_balances(
    balances: DataFrame, window: WindowSpec, days: DateRange
) -> DataFrame:
    """Forward-fill each row with a positive ``backlog`` until the day before the next row.

    Other rows appear only on their own day. ``shown`` is the output day offset, ``day`` its date.
    """
    next_change_day = F.lead("day_no", 1, (days.end - days.start).days + 1).over(window)
    fill_end = F.when(F.col("backlog") > 0, next_change_day - 1).otherwise(
        F.col("day_no")
    )
    return (
        balances.withColumn("last", fill_end)
        .withColumn("shown", F.explode(F.sequence("day_no", "last")))
        .filter(F.col("shown") >= 0)
        .withColumn("day", F.date_add(F.lit(days.start), F.col("shown")))
    )


def _compute_daily_deltas(tickets: DataFrame, days: DateRange) -> DataFrame:
    """Count tickets ``opened`` and ``resolved`` per reason and zero-based ``day_no``.

    ``born`` is the change in the sum of the open tickets' creation day offsets. Day -1 aggregates
    all activity before the start of the range.
    """
    created, sign = F.col("created"), F.col("sign")
    deltas = F.array(
        F.struct(created.alias("day_no"), F.lit(1).alias("sign")),
        F.struct(
            (created + _days_to_resolve()).alias("day_no"), F.lit(-1).alias("sign")
        ),
    )
    ticket_deltas = _with_created_day(tickets, days).select(
        "reason", created, F.inline(deltas)
    )
    return _group_by_day(ticket_deltas, ["reason"], days).agg(
        F.count_if(sign > 0).alias("opened"),
        F.count_if(sign < 0).alias("resolved"),
        F.sum(sign * created).alias("born"),
    )


def ticket_backlog(tickets: DataFrame, days: DateRange) -> DataFrame:
    """Return opened and resolved counts, end-of-day backlog and its mean age, per day and reason.

    Tickets are deduplicated to their current version, and those without a creation time are
    excluded. Resolution time is rounded to the second: negative values count as resolved
    immediately, and null or non-finite values as never resolved. Tickets still open from before
    the range are carried over. Day and reason combinations with no tickets are omitted.

    Each ticket emits a +1 and a -1 delta, and the backlog is their running sum. This avoids
    exploding to one row per ticket and day: a reason has at most one row per day, regardless of
    ticket volume.
    """
    window = Window.partitionBy("reason").orderBy("day_no")
    day_no = F.col("day_no")
    output_day = F.col("shown")
    backlog = F.col("backlog")
    balances = _compute_daily_deltas(tickets, days).withColumns(
        {
            "backlog": F.sum(F.col("opened") - F.col("resolved")).over(window),
            "born": F.sum("born").over(window),
        }
    )

    def zero_if_filled(name: str) -> Column:
        return F.when(output_day == day_no, F.col(name)).otherwise(0).alias(name)

    return _forward_fill_balances(balances, window, days).select(
        "day",
        "reason",
        zero_if_filled("opened"),
        zero_if_filled("resolved"),
        backlog,
        F.try_divide(output_day * backlog - F.col("born"), backlog).alias(
            "mean_age_days"
        ),
    )


def backlog_ages(
    tickets: DataFrame, days: DateRange, borders: Sequence[int] = AGE_BUCKET_BOUNDS
) -> DataFrame:
    """Break down :func:`ticket_backlog` by age bucket, since a mean can hide very old tickets.

    Age is the number of calendar days since creation. A bucket spans ``min_age_days`` to
    ``max_age_days``, which is null for the oldest bucket. Empty buckets are omitted.

    A ticket emits an entry and an exit delta for each bucket it reaches, and bucket counts are
    running sums of those deltas. Cost scales with the number of buckets, not with ticket age.
    """
    if any(low >= high for low, high in pairwise([0, *borders])):
        raise ValueError(f"borders must be positive and rising, not {list(borders)}")
    buckets = [
        F.struct(F.lit(low).alias("low"), F.lit(high).cast("int").alias("high"))
        for low, high in pairwise([0, *borders, None])
    ]
    created = F.col("created")
    lifetime = F.col("lifetime")
    backlog = F.col("backlog")
    deltas = F.array(
        F.struct((created + F.col("low")).alias("day_no"), F.lit(1).alias("sign")),
        F.struct(
            (created + F.least("high", lifetime)).alias("day_no"),
            F.lit(-1).alias("sign"),
        ),
    )
    keys = ["reason", "low", "high"]
    bucket_deltas = (
        _with_created_day(tickets, days)
        .select("reason", created, _days_to_resolve().alias("lifetime"))
        .select("*", F.inline(F.array(*buckets)))
        .filter(lifetime.isNull() | (lifetime > F.col("low")))
        .select(*keys, F.inline(deltas))
    )
    window = Window.partitionBy(*keys).orderBy("day_no")
    net_deltas = _group_by_day(bucket_deltas, keys, days).agg(
        F.sum("sign").alias("net")
    )
    balances = net_deltas.withColumn("backlog", F.sum("net").over(window))
    total_backlog = F.sum(backlog).over(Window.partitionBy("day", "reason"))
    return (
        _forward_fill_balances(balances, window, days)
        .filter(backlog > 0)
        .select(
            "day",
            "reason",
            F.col("low").alias("min_age_days"),
            (F.col("high") - 1).alias("max_age_days"),
            backlog,
            (100 * backlog / total_backlog).alias("pct_of_backlog"),
        )
    )
