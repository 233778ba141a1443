"""Sequence matching for ordered steps (chains) in event logs with heavily skewed keys.

Of all chains that have reached a step, only the one that started last can become the shortest. It
is therefore enough to carry forward the latest start time per step, with no self-join of events.
Each key's timeline is split into time slots that are processed in parallel. Within a slot, a chain
continued from an earlier slot has a *sentinel* start time that encodes the step at which it
entered. A second pass, over one row per slot, replaces the sentinels with the actual start times.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from monthwise.functions.dates import time_bucket

SLOT_DURATION = timedelta(minutes=30)

_MIN_TIME_SENTINEL = -(2**62)


def _sentinel_start(step: int) -> int:
    """Return a sentinel that sorts below every actual start time.

    Later steps get lower values, because their chains cannot have started later.
    """
    return _MIN_TIME_SENTINEL - step


def _preceding_rows_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _summarize_slots(
    step_flags: DataFrame, keys: Sequence[str], num_steps: int
) -> DataFrame:
    """Compute the ``latest`` start, shortest ``inner`` chain and ``arrivals`` per slot and step.

    ``arrivals`` holds, for each earlier step, the first time that a chain which entered the slot
    at that step reaches the current one.
    """
    event_time = F.col("_at")
    preceding_window = _preceding_rows_window([*keys, "_slot"], "_at")
    aggs = []
    carried_start = event_time
    for step in range(num_steps):
        step_flags = step_flags.withColumn(
            f"_start_{step}", F.when(F.col(f"_is_{step}"), carried_start)
        )
        start = F.col(f"_start_{step}")
        carried_start = F.coalesce(
            F.max(start).over(preceding_window), F.lit(_sentinel_start(step))
        )
        arrivals = [
            F.min(F.when(start == _sentinel_start(entry_step), event_time))
            for entry_step in range(step)
        ]
        aggs += [
            F.max(start).alias(f"_latest_{step}"),
            F.min(F.when(start > _MIN_TIME_SENTINEL, event_time - start)).alias(
                f"_inner_{step}"
            ),
            F.array(*arrivals).alias(f"_arrivals_{step}"),
        ]
    return step_flags.groupBy(*keys, "_slot").agg(*aggs)


def find_shortest_chains(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    steps: Sequence[Column],
    slot_duration: timedelta = SLOT_DURATION,
) -> DataFrame:
    """Return the shortest chain's duration in ``micros`` per key and ``step_no`` reached.

    A chain to step k is a sequence of events that match the first k conditions at strictly
    increasing values of the timezone-naive ``time_col``. Other events may occur in between. An
    event may match several conditions but is used at most once per chain. Duplicate events and
    null timestamps are ignored. A task sorts at most one slot of a key's events, and
    ``slot_duration`` does not affect the result.
    """
    if not steps:
        raise ValueError("a chain needs at least one step")
    step_flags = (
        events.filter(F.col(time_col).isNotNull())
        .groupBy(*keys, time_col)
        .agg(
            *[
                F.bool_or(condition).alias(f"_is_{step}")
                for step, condition in enumerate(steps)
            ]
        )
        .withColumn("_at", time_bucket(time_col, timedelta.resolution))
        .withColumn("_slot", time_bucket(time_col, slot_duration))
    )
    slots = _summarize_slots(step_flags, keys, len(steps))
    preceding_window = _preceding_rows_window(keys, "_slot")
    min_durations = []
    for step in range(len(steps)):
        latest_start, incoming_starts = F.col(f"_latest_{step}"), [
            F.col(f"_in_{i}") for i in range(step)
        ]
        replacements = [
            F.when(latest_start == _sentinel_start(i), start)
            for i, start in enumerate(incoming_starts)
        ]
        resolved_start = F.coalesce(
            F.when(latest_start > _MIN_TIME_SENTINEL, latest_start), *replacements
        )
        slots = slots.withColumn(
            f"_in_{step}", F.max(resolved_start).over(preceding_window)
        )
        cross_slot_durations = [
            F.col(f"_arrivals_{step}")[i] - start
            for i, start in enumerate(incoming_starts)
        ]
        min_durations.append(
            F.min(F.array_min(F.array(f"_inner_{step}", *cross_slot_durations)))
        )
    return (
        slots.groupBy(*keys)
        .agg(F.array(*min_durations).alias("_shortest"))
        .select(*keys, F.posexplode("_shortest").alias("_step", "micros"))
        .filter(F.col("micros").isNotNull())
        .select(*keys, (F.col("_step") + 1).alias("step_no"), "micros")
    )
