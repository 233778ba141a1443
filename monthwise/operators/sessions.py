"""Sessionization for logs that may be heavily skewed by user."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.dates import time_bucket


def views_to_spans(
    views: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Convert each view to a single-view session, as input for :func:`merge_spans`."""
    return views.select(
        *keys,
        F.col(timestamp_col).alias("session_start"),
        F.col(timestamp_col).alias("session_end"),
        F.lit(1).cast("long").alias("views"),
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's spans that are at most ``gap`` apart, summing their views.

    Spans that start in the same time bucket of width ``gap`` always belong to the same session, so
    they are pre-aggregated before any shuffle. The window then sees one row per bucket, even for a
    hot key. The output has the same schema as the input, so stored sessions can be merged
    incrementally with new views.
    """
    span_aggs = [
        F.max("session_end").alias("session_end"),
        F.sum("views").alias("views"),
    ]
    buckets = spans.groupBy(*keys, time_bucket("session_start", gap).alias("slot")).agg(
        F.min("session_start").alias("slot_start"), *span_aggs
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col("slot_start") > previous_end + F.lit(gap), F.lit(True)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        buckets.withColumn("opening", F.when(is_new_session, F.col("slot_start")))
        .withColumn("session_start", F.max("opening").over(running_window))
        .groupBy(*keys, "session_start")
        .agg(*span_aggs)
    )
