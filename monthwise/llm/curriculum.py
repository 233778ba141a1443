"""Mix data sources according to target weights that change during training.

Training time runs from 0 to 1. A source's schedule gives its weight at evenly spaced times, with
linear interpolation in between. The schedule's integral is the source's overall weight, and its
cumulative integral is the source's cumulative demand for words. A document is scheduled at the
time that demand reaches its offset in the source's queue.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.columns import let
from monthwise.llm.expressions import words
from monthwise.llm.rows import join_attributes_deduplicated, skew_join, row_key
from monthwise.operators.ordering import (
    with_running_totals,
    accumulate_in_ranges,
    with_rank,
)
from monthwise.runtime.folders import Workspace, materialize

# Takes a DataFrame of ``source`` and ``source_size`` and adds a ``schedule`` array column.
Scheduler = Callable[[DataFrame], DataFrame]

# Hash-partition each source's queue into 2**10 slices so that no task sorts an entire source.
_SLICE_BITS = 10


def round_robin_scheduler(schedules: Sequence[Sequence[float]]) -> Scheduler:
    """Return a scheduler that assigns schedules round-robin in code point order, nulls last."""

    def assign_schedules(sources: DataFrame) -> DataFrame:
        schedule_array = F.array(
            *[F.lit(list(map(float, schedule))) for schedule in schedules]
        )
        ranked = with_rank(sources, [], [F.col("source").asc_nulls_last()])
        return ranked.withColumn(
            "schedule", schedule_array[(F.col("rank_no") - 1) % len(schedules)]
        )

    return assign_schedules


def table_scheduler(schedules: DataFrame) -> Scheduler:
    """Return a scheduler that looks up ``schedule`` by ``source``, using the max for duplicates."""
    schedule_lookup = schedules.groupBy(F.col("source").alias("listed")).agg(
        F.max("schedule").cast("array<double>").alias("schedule")
    )
    return lambda sources: sources.join(
        schedule_lookup, F.col("source").eqNullSafe(F.col("listed")), "left"
    )


def _validate_schedule(schedule: Column) -> Column:
    """Validate a schedule and pad it to at least two weights.

    A null or empty schedule has zero weight, and a single weight is treated as constant.
    """
    is_invalid = F.exists(
        schedule, lambda weight: weight.isNull() | ~weight.between(0, 1e100)
    )
    return (
        F.when(schedule.isNull() | (F.size(schedule) == 0), F.lit([0.0, 0.0]))
        .when(
            is_invalid,
            F.raise_error("a schedule's weights must be finite and not negative"),
        )
        .when(F.size(schedule) == 1, F.concat(schedule, schedule))
        .otherwise(schedule)
    )


def _cumulative_integrals(schedule: Column) -> Column:
    """Return the schedule's integral from time 0 to each of its points."""
    n_steps = F.size(schedule) - 1

    def append_integral(acc: Column, step: Column) -> Column:
        area = (schedule[step - 1] + schedule[step]) / 2 / n_steps
        return F.array_append(acc, acc[step - 1] + area)

    return F.aggregate(F.sequence(F.lit(1), n_steps), F.lit([0.0]), append_integral)


def _inverse_cdf(quantile: Column, schedule: Column, integrals: Column) -> Column:
    """Return the earliest time at which cumulative demand reaches ``quantile`` of the total."""
    n_steps = F.size(schedule) - 1

    def solve_for_time(demand: Column) -> Column:
        def solve_in_step(step: Column) -> Column:
            residual = (demand - integrals[step]) * n_steps
            weight = schedule[step]
            slope = schedule[step + 1] - schedule[step]
            # Solve weight * x + slope * x**2 / 2 = residual, in a form that allows a zero slope.
            root = F.sqrt(
                F.greatest(weight * weight + 2 * slope * residual, F.lit(0.0))
            )
            return (
                step + F.coalesce(F.try_divide(2 * residual, weight + root), F.lit(0.0))
            ) / n_steps

        n_points_below = F.size(F.filter(integrals, lambda area: area < demand))
        return let(F.greatest(n_points_below - 1, F.lit(0)), solve_in_step)

    return let(quantile * integrals[n_steps], solve_for_time)


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any source's shortfall (water-filling).

    Sorting by supply per unit weight puts exhausted sources first. Each row computes the words per
    unit weight assuming all preceding sources are exhausted; the maximum is the actual rate.
    """
    supply, weight = F.col("supply"), F.col("weight")
    weighted = sources.withColumns(
        {
            "weight": F.element_at("integrals", -1),
            "supply": max_epochs * F.col("source_size"),
        }
    )
    sort_keys = [F.try_divide(supply, weight).asc_nulls_last(), "source"]
    running_totals = with_running_totals(
        weighted, [], sort_keys, ["supply", "weight", "source_size"]
    )
    remaining_budget = budget_share * F.col("source_size_total") - F.col(
        "supply_before"
    )
    rate = F.try_divide(
        remaining_budget, F.col("weight_total") - F.col("weight_before")
    )
    max_rate = running_totals.filter(weight > 0).agg(F.max(rate)).first()[0] or 0.0
    return weighted.select(
        *sources.columns, F.least(supply, max_rate * weight).alias("target")
    )


def _with_queue_offsets(doc_sizes: DataFrame, slices: DataFrame) -> DataFrame:
    """Add ``ahead``, the number of words preceding each document in its source's queue."""
    slice_window = Window.partitionBy("slice").orderBy("draw", "row_key")
    total_size = F.col("size") * F.col("copies")
    return (
        doc_sizes.withColumn(
            "in_slice", F.sum(total_size).over(slice_window) - total_size
        )
        .join(slices, "slice")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .withColumn(
            "ahead", F.col("offset") + F.col("in_slice") + F.col("copy") * F.col("size")
        )
    )


def plan_mix(
    docs: DataFrame,
    scheduler: Scheduler,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the training ``times`` of every input row, one per epoch in which it is sampled.

    The budget is ``budget_share`` times the corpus word count. It is split among sources by overall
    weight, with each capped at ``max_epochs`` times its own size. Each source cycles through its
    documents in a random order determined by ``seed``, sampling those whose midpoint falls within
    its target. Documents are never truncated, so a source misses its target by at most half a
    document.

    The result has ``row_key``, ``source``, ``copy`` (the index among duplicate rows), ``size`` in
    words, ``source_size``, ``target`` and ``times``. It does not depend on partitioning.

    Null is treated as a regular source. Sources without a schedule get no budget. Null or empty
    text has size 0 and is never sampled. Rows with a duplicate or null id are separate documents.
    Other columns are ignored, and empty input returns an empty result.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "a mix needs a budget that is not negative, and at least one epoch"
        )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("group")
    n_words = F.size(words("text")).cast("long")
    shuffle_key = F.xxhash64(F.lit(seed), "row_key")
    bucket = F.shiftright(shuffle_key, 64 - _SLICE_BITS).alias("part")
    with Workspace() as workspace:
        doc_sizes = workspace.store(
            docs.select(
                row_key("source").alias("row_key"), "source", n_words.alias("size")
            )
            .groupBy("row_key", "source", "size")
            .agg(F.count("*").alias("copies"))
            .withColumns({"draw": shuffle_key, "slice": F.struct("source", bucket)})
        )
        source_window = Window.partitionBy("slice.source").orderBy("slice.part")
        slices = workspace.store(
            doc_sizes.groupBy("slice")
            .agg(F.sum(F.col("size") * F.col("copies")).alias("words"))
            .withColumn("offset", F.sum("words").over(source_window) - F.col("words"))
        )
        sources = workspace.store(
            scheduler(
                slices.groupBy("slice.source").agg(F.sum("words").alias("source_size"))
            )
            .select(
                "source",
                "source_size",
                _validate_schedule(F.col("schedule")).alias("schedule"),
            )
            .withColumn("integrals", _cumulative_integrals(F.col("schedule")))
        )
        targets = workspace.store(
            _with_targets(sources, budget_share, max_epochs)
            .select(source_key, "*")
            .drop("source")
        )
        size, target = F.col("size"), F.col("target")
        midpoints = F.transform(
            F.sequence(F.lit(0), F.lit(max_epochs - 1)),
            lambda epoch: epoch * F.col("source_size") + F.col("ahead") + size / 2,
        )
        times = F.transform(
            F.filter(midpoints, lambda midpoint: (size > 0) & (midpoint <= target)),
            lambda midpoint: _inverse_cdf(
                midpoint / target, F.col("schedule"), F.col("integrals")
            ),
        )
        doc_offsets = _with_queue_offsets(doc_sizes, slices).select(
            source_key, "row_key", "copy", "size", "ahead"
        )
        return materialize(
            skew_join(
                doc_offsets, targets, ["group"], "source_size", spread_by="ahead"
            ).select(
                "row_key",
                "group.source",
                "copy",
                size,
                "source_size",
                target,
                times.alias("times"),
            )
        )


def training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per training sample, with ``epoch``, ``time`` and ``position``.

    ``position`` is the exact number of words that precede the sample in training. It is a running
    total over samples range-partitioned and sorted by time, with ties broken by id. A document
    that is never sampled keeps one row in which all three columns are null.
    """
    samples = plan.select("*", F.posexplode("times").alias("epoch", "time")).drop(
        "times"
    )
    running_totals = accumulate_in_ranges(
        samples, [], ["time", "row_key", "copy", "epoch"], ["size"]
    )
    unsampled = plan.filter(F.size("times") == 0).drop("times")
    sampled = running_totals.select(
        *samples.columns, F.col("size_before").alias("position")
    )
    return materialize(sampled.unionByName(unsampled, allowMissingColumns=True))


def build_mixed_corpus(docs: DataFrame, order: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per sample in a ``training_order``, globally sorted by position.

    Adds ``size``, ``epoch``, ``time`` and ``position``, replacing existing columns of those names.
    When written, the output files contain the training stream in order.
    """
    duplicate_keys = order.filter(F.col("copy") == 1).select(
        "row_key", F.lit(True).alias("repeated")
    )
    samples = materialize(
        order.filter(F.col("position").isNotNull())
        .select("row_key", "size", "epoch", "time", "position")
        .join(duplicate_keys.distinct(), "row_key", "left")
        .fillna({"repeated": False})
    )
    return join_attributes_deduplicated(docs, samples).orderBy("position")
