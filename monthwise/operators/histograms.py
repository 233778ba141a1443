"""Exact summary statistics from value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.numbers import to_wide_decimal
from monthwise.operators.ordering import with_running_totals


def describe_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``size``, ``total``, ``lowest``, ``highest`` and the two middle values per group.

    ``histogram`` has one row per group and ``value_col``. Its frequency is in ``count_col`` and
    must be 0 for a null value. ``total`` is intended for integer values.

    ``lower_middle`` and ``upper_middle`` are equal for an odd size, and their mean is the exact
    median. Unlike Spark's built-in ``median``, this does not hold all of a group's distinct values
    in one task's memory. ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    twice_count_before = F.col(f"{count_col}_before") * 2
    twice_cumulative_count = twice_count_before + F.col(count_col) * 2
    size = F.col(f"{count_col}_total")
    return (
        with_running_totals(histogram, keys, [value_col], [count_col])
        .groupBy(*keys)
        .agg(
            F.sum(count_col).alias("size"),
            F.sum(to_wide_decimal(value_col) * F.col(count_col)).alias("total"),
            F.min(value_col).alias("lowest"),
            F.max(value_col).alias("highest"),
            F.min(F.when(twice_cumulative_count >= size, F.col(value_col))).alias(
                "lower_middle"
            ),
            F.max(F.when(twice_count_before <= size, F.col(value_col))).alias(
                "upper_middle"
            ),
            *extra_aggs,
        )
    )
