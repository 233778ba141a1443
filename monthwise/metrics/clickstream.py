"""Clickstream metrics: target page visits, sessions, retention and navigation paths."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.dates import month_key, month_start
from monthwise.functions.documents import json_scalar
from monthwise.functions.numbers import percent
from monthwise.operators.chains import find_shortest_chains
from monthwise.operators.components import connected_components
from monthwise.operators.histograms import describe_histogram
from monthwise.operators.joins import lookup
from monthwise.operators.ordering import with_next_values
from monthwise.operators.sessions import views_to_spans, merge_spans
from monthwise.operators.sketches import (
    build_distinct_sketches,
    estimate_union_cardinality,
)
from monthwise.operators.walks import reach_probabilities
from monthwise.period import DateRange, Period
from monthwise.runtime.folders import materialize
from monthwise.sources.tables import literal_table

SESSION_GAP = timedelta(minutes=30)

_SKETCH_MERGE_PARTITIONS = 128


@dataclass(frozen=True)
class Target:
    """A campaign target page, matched by exact path and, optionally, a JSON payload value."""

    name: str
    path: str
    member: str | None = None
    value: str | None = None

    def is_visited(self) -> Column:
        path_matches = F.col("path") == self.path
        if self.member is None:
            return path_matches
        # Skip JSON parsing unless the payload contains the value or an escape that could encode it.
        payload = F.col("event_data")
        may_match = payload.contains(self.value) | payload.contains("\\")
        return (
            path_matches & may_match & (json_scalar(payload, self.member) == self.value)
        )


COSTS = Target("costs", "/costs")
PRICING = Target("pricing", "/pricing", member="step", value="101")
TARGETS = (COSTS, PRICING)


def filter_signed_in(
    tracks: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Return signed-in tracks with a top-level ``user_id``, optionally within a date range."""
    if date_range is not None:
        tracks = tracks.filter(date_range.contains("ds"))
    return tracks.withColumn("user_id", F.col("usr.user_id")).filter(
        F.col("user_id").isNotNull()
    )


def get_target_views(
    tracks: DataFrame,
    date_range: DateRange | None = None,
    targets: Sequence[Target] = TARGETS,
) -> DataFrame:
    """Return ``user_id``, ``day`` and ``target`` for each signed-in target view, keeping duplicates.

    The path filter is pushed down to the scan, and payloads are parsed only on paths that need it.
    """
    matched_targets = F.array(
        *[F.when(target.is_visited(), target.name) for target in targets]
    )
    return (
        filter_signed_in(tracks, date_range)
        .filter(
            F.col("ds").isNotNull()
            & F.col("path").isin([target.path for target in targets])
        )
        .select(
            "user_id",
            F.col("ds").alias("day"),
            F.explode(matched_targets).alias("target"),
        )
        .filter(F.col("target").isNotNull())
    )


def page_visits(
    tracks: DataFrame, period: Period, targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Return the distinct combinations of user, visit date and target in the period."""
    views_df = get_target_views(tracks, period.days, targets)
    return views_df.withColumnRenamed("day", "visit_date").distinct()


def step_counts(
    tracks: DataFrame, period: Period, target: Target = PRICING
) -> DataFrame:
    """Count views and users per value of the target's payload field; ``step`` is null if missing."""
    return (
        tracks.filter(period.days.contains("ds") & (F.col("path") == target.path))
        .groupBy(json_scalar("event_data", target.member).alias("step"))
        .agg(
            F.count("*").alias("views"), F.count_distinct("usr.user_id").alias("users")
        )
    )


def ordered_funnel(
    tracks: DataFrame,
    date_range: DateRange,
    paths: Sequence[str],
    conversion_window: timedelta,
) -> DataFrame:
    """Compute user counts and time to convert for each step of an ordered funnel of exact paths.

    A user reaches a step by viewing it and all earlier steps at increasing timestamps, within
    ``conversion_window`` of the first. Other views may occur in between, any view of the first page
    may start the sequence, and a path may repeat. ``median_seconds`` is the exact median of each
    user's fastest sequence. Every step has a row, even if no user reaches it.
    """
    views_df = filter_signed_in(tracks, date_range).filter(F.col("path").isin(*paths))
    chains_df = find_shortest_chains(
        views_df, ["user_id"], "tracked_at", [F.col("path") == p for p in paths]
    )
    converted_df = chains_df.filter(
        F.col("micros") <= conversion_window // timedelta.resolution
    )
    histogram_df = converted_df.groupBy("step_no", "micros").count()
    stats_df = describe_histogram(histogram_df, ["step_no"], "micros", "count")
    steps_df = literal_table(
        tracks.sparkSession, enumerate(paths, 1), "step_no int, path string"
    )
    user_count = F.coalesce("size", F.lit(0))
    # The unpartitioned window is safe because there is only one row per step.
    first_step_users = F.first(user_count).over(Window.orderBy("step_no"))
    return steps_df.join(stats_df, "step_no", "left").select(
        "step_no",
        "path",
        user_count.alias("users"),
        F.try_divide(100 * user_count, first_step_users).alias("pct_of_first"),
        ((F.col("lower_middle") + F.col("upper_middle")) / 2e6).alias("median_seconds"),
    )


def section_behaviour(
    tracks: DataFrame, period: Period, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute users, views, sessions, mean session duration and bounce rate per site section.

    A section is the first path segment. Views are sessionized per user and section, so viewing
    another section in between does not end a session.
    """
    views_df = (
        filter_signed_in(tracks, period.days)
        .filter(F.col("tracked_at").isNotNull() & F.col("path").rlike(r"\A/[^/?]"))
        .select("track_id", "user_id", "tracked_at", "path")
        .distinct()
        .withColumn("section", F.lower(F.regexp_extract("path", r"\A/([^/?]+)", 1)))
    )
    session_keys = ["user_id", "section"]
    session_seconds = (F.col("session_end") - F.col("session_start")).cast(
        "decimal(18,6)"
    )
    user_stats_df = (
        merge_spans(
            views_to_spans(views_df, session_keys, "tracked_at"),
            session_keys,
            session_gap,
        )
        .groupBy(*session_keys)
        .agg(
            F.count_if(F.col("views") == 1).alias("bounces"),
            F.sum("views").alias("views"),
            F.count("*").alias("sessions"),
            F.sum(session_seconds).alias("seconds"),
        )
    )
    return user_stats_df.groupBy("section").agg(
        F.count("*").alias("users"),
        F.sum("views").alias("views"),
        F.sum("sessions").alias("sessions"),
        (F.sum("seconds").cast("double") / F.sum("sessions")).alias(
            "avg_session_seconds"
        ),
        (100 * F.sum("bounces") / F.sum("sessions")).alias("bounce_rate"),
    )


def visitor_retention(tracks: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of users grouped by their first active month."""
    activity_df = (
        filter_signed_in(tracks)
        .filter(F.col("ds").isNotNull())
        .select("user_id", month_start("ds").alias("month"))
        .distinct()
    )
    # In both windows, each partition has at most one row per calendar month.
    cohorts_df = (
        activity_df.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users", F.max("active_users").over(Window.partitionBy("cohort"))
        )
    )
    return cohorts_df.select(
        month_key("cohort").alias("cohort_month"),
        F.round(F.months_between("month", "cohort")).cast("int").alias("months_since"),
        "cohort_users",
        "active_users",
        percent("active_users", "cohort_users").alias("retention"),
    )


def approx_rolling_visitors(
    tracks: DataFrame, window_days: int = 30, targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Estimate distinct visitors over a trailing window for each target and day with a visit."""
    daily_sketches_df = build_distinct_sketches(
        get_target_views(tracks, targets=targets), ["target", "day"], "user_id"
    )
    return (
        daily_sketches_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy("target", F.date_add("day", "age").alias("day"))
        .agg(
            estimate_union_cardinality().alias("approx_visitors"),
            F.min("age").alias("freshest"),
        )
        .filter(F.col("freshest") == 0)
        .drop("freshest")
    )


def approx_frequent_paths(
    tracks: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find paths with at least ``min_share`` of a month's views, using a frequent-items sketch.

    Paths below ``min_share - max_error`` are never returned, and each count's error is at most
    ``max_error`` times the month's views. Only one fixed-size sketch per task and month is
    shuffled, rather than the long tail of paths.
    """
    # With k counters the error is at most 3.5 / k of the row count; size k for half of max_error.
    num_counters = math.ceil(7 / max_error)
    max_candidates = math.ceil(1 / (min_share - max_error))
    # Merge sketches in two stages so that no single task receives all of a month's sketches.
    merge_bucket = F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS
    return (
        tracks.filter(F.col("ds").isNotNull() & F.col("path").isNotNull())
        .select(month_start("ds").alias("month"), merge_bucket.alias("merger"), "path")
        .groupBy("month", "merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(path, {num_counters})").alias("sketch"),
            F.count("*").alias("views"),
        )
        .groupBy("month")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("views").alias("month_views"),
        )
        .withColumn(
            "leaders", F.expr(f"approx_top_k_estimate(sketch, {max_candidates})")
        )
        .select(
            "month", "month_views", F.inline("leaders").alias("path", "approx_views")
        )
        .filter(
            F.col("approx_views") >= (min_share - max_error / 2) * F.col("month_views")
        )
        .select(
            month_key("month").alias("month"), "path", "approx_views", "month_views"
        )
    )


def visitor_identity_groups(tracks: DataFrame) -> DataFrame:
    """Assign each user to an identity group linked by shared devices, with the group's size."""
    device_id = F.nullif(F.col("usr.device_id"), F.lit("")).alias("device_id")
    user_devices_df = materialize(
        filter_signed_in(tracks).select("user_id", device_id).distinct()
    )
    valid_user_devices_df = user_devices_df.filter(F.col("device_id").isNotNull())
    devices_df = materialize(
        valid_user_devices_df.groupBy("device_id").agg(
            F.min("user_id").alias("owner"), F.count("*").alias("users")
        )
    )
    # Link each device's users to one representative, which connects them without pairwise edges.
    shared_devices_df = materialize(
        devices_df.filter(F.col("users") > 1).select("device_id", "owner")
    )
    edges_df = (
        lookup(valid_user_devices_df, shared_devices_df, ["device_id"])
        .select("user_id", "owner")
        .toDF("a", "b")
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "user_id")

    device_owners_df = devices_df.select(
        F.col("owner").alias("user_id"), F.lit(1).alias("devices")
    )
    users_df = materialize(
        user_devices_df.select("user_id", F.lit(0).alias("devices"))
        .unionByName(device_owners_df)
        .groupBy("user_id")
        .agg(F.sum("devices").alias("devices"))
        .join(components_df, "user_id", "left")
    )
    groups_df = (
        users_df.filter(F.col("component").isNotNull())
        .groupBy("component")
        .agg(
            F.min("user_id").alias("group_id"),
            F.count("*").alias("group_users"),
            F.sum("devices").alias("group_devices"),
        )
    )
    return lookup(users_df, groups_df, ["component"], "left").select(
        "user_id",
        F.coalesce("group_id", "user_id").alias("group_id"),
        F.coalesce("group_users", F.lit(1)).alias("group_users"),
        F.coalesce("group_devices", "devices").alias("group_devices"),
    )


def page_transitions(
    tracks: DataFrame, period: Period, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count transitions from ``path`` to ``next_path``; a null ``next_path`` marks an exit."""
    views_df = (
        filter_signed_in(tracks, period.days)
        .select("user_id", "tracked_at", "track_id", "path")
        .filter(F.col("tracked_at").isNotNull() & F.col("path").isNotNull())
        .distinct()
    )
    is_same_session = F.col("next.tracked_at") <= F.col("tracked_at") + F.lit(
        session_gap
    )
    return (
        with_next_values(views_df, ["user_id"], ["tracked_at", "track_id", "path"])
        .groupBy("path", F.when(is_same_session, F.col("next.path")).alias("next_path"))
        .agg(F.count("*").alias("moves"))
    )


def target_reach_probability(
    tracks: DataFrame,
    period: Period,
    target_path: str = PRICING.path,
    session_gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Compute each page's probability of eventually reaching ``target_path`` before an exit."""
    transitions_df = page_transitions(tracks, period, session_gap).toDF(
        "state", "next_state", "moves"
    )
    return reach_probabilities(transitions_df, target_path).toDF(
        "path", "views", "reach_probability"
    )
