"""Row numbers, ranks, running totals and lead values that never put a large group in one task.

A plain window sorts each group on one core. These operators split a group into ordered slices,
compute prefix sums within each slice, and then add the totals of the preceding slices as offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from monthwise.functions.columns import verbatim
from monthwise.operators import joins
from monthwise.runtime.folders import materialize
from monthwise.runtime.sizing import broadcast_if_small, is_small

# Records are numbered in blocks of 2**16 positions, which bounds what one task has to sort.
_BLOCK_BITS = 16

_TOP_N_BUCKETS = 64

# Each range partition replicates its sums to all others, so the added rows grow quadratically.
_MAX_RANGES = 4096


def _exclusive_prefix_sums(
    window: WindowSpec, weights: Sequence[str]
) -> dict[str, Column]:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        f"{w}_before": F.coalesce(F.sum(w).over(preceding), F.lit(0)) for w in weights
    }


def _running_totals_single_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {f"{w}_total": F.sum(w).over(full_frame) for w in weights}
    return rows.withColumns(_exclusive_prefix_sums(window, weights) | totals)


def _running_totals_by_slice(
    rows: DataFrame,
    keys: Sequence[str],
    slice_cols: Sequence[str],
    order: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    """Compute running totals slice by slice. ``slice_cols`` must sort the same way as the rows."""
    sums = rows.groupBy(*keys, *slice_cols).agg(*[F.sum(w).alias(w) for w in weights])
    offsets = with_running_totals(sums, keys, slice_cols, weights).drop(*weights)
    offsets = offsets.withColumnsRenamed(
        {f"{w}_before": f"{w}_offset" for w in weights}
    )
    return (
        rows.withColumns(
            _exclusive_prefix_sums(
                Window.partitionBy(*keys, *slice_cols).orderBy(*order), weights
            )
        )
        .join(offsets, [*keys, *slice_cols], "left")
        .withColumns(
            {
                f"{w}_before": F.col(f"{w}_before") + F.col(f"{w}_offset")
                for w in weights
            }
        )
        .drop(*slice_cols, *[f"{w}_offset" for w in weights])
    )


def _partition_by_range(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows about evenly and add the ordered partition ID as ``_range``."""
    # Range bounds are sampled. Materializing keeps them stable across readers and retries.
    return materialize(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )


def accumulate_in_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    """Add each weight's exclusive prefix sum within its group, and its group total.

    The new columns are ``<weight>_before`` and ``<weight>_total``. The rows are range-partitioned,
    so ``order`` should have few ties. Only a partition's first and last groups can span partitions;
    one row of each is replicated to all other partitions with that group's partial sums. The plan
    is lazy and has no branches, so every step sees the same range bounds.
    """
    n_ranges = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_RANGES
    )
    group = F.struct(F.lit(0), *keys)
    by_range = Window.partitionBy("_range")
    by_slice = Window.partitionBy("_range", *keys)
    is_boundary = (group == F.min(group).over(by_range)) | (
        group == F.max(group).over(by_range)
    )
    should_replicate = F.col("_at_edge") & (
        F.row_number().over(by_slice.orderBy(*order)) == 1
    )
    target_ranges = F.when(F.col("_travels"), F.sequence(F.lit(0), F.lit(n_ranges - 1)))
    is_original = F.col("_host") == F.col("_range")
    replicated = (
        rows.repartitionByRange(n_ranges, *keys, *order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_at_edge", is_boundary)
        .withColumns(
            {"_travels": should_replicate}
            | {f"{w}_sum": F.sum(w).over(by_slice) for w in weights}
        )
        .withColumn("_host", F.explode(target_ranges.otherwise(F.array("_range"))))
        .withColumns(
            {
                w: F.when(is_original, F.col(w)).otherwise(F.col(f"{w}_sum"))
                for w in weights
            }
        )
    )
    added_cols = [f"{w}_{suffix}" for suffix in ("before", "total") for w in weights]
    summed = _running_totals_single_window(
        replicated, ["_host", *keys], ["_range", *order], weights
    )
    return summed.filter(is_original).select(*rows.columns, *added_cols)


def with_running_totals(
    summary: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    """Apply :func:`accumulate_in_ranges`, or a plain window if the input fits in one task."""
    strategy = (
        _running_totals_single_window if is_small(summary) else accumulate_in_ranges
    )
    return strategy(summary, keys, order, weights)


def with_running_totals_by_group_size(
    table: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    """Add running totals to a materialized table with many groups, most of them small.

    Group sizes are counted first. Groups that fit in one task need only one shuffle; larger ones
    go through :func:`accumulate_in_ranges`.
    """
    if is_small(table):
        return _running_totals_single_window(table, keys, order, weights)
    keyed = table.withColumn("_group", F.xxhash64(*keys))
    sizes = keyed.groupBy("_group").count()
    hot_keys = materialize(
        sizes.filter(F.col("count") > joins.ROWS_PER_TASK).select("_group")
    )
    if hot_keys.isEmpty():
        return _running_totals_single_window(table, keys, order, weights)
    regular, skewed = (
        keyed.join(broadcast_if_small(hot_keys), "_group", how)
        for how in ("anti", "semi")
    )
    # Add a tiebreaker, since tied rows would all land in the same range partition.
    skewed = materialize(skewed.withColumn("_row", F.monotonically_increasing_id()))
    return (
        _running_totals_single_window(regular, keys, order, weights)
        .unionByName(
            accumulate_in_ranges(skewed, keys, [*order, "_row"], weights).drop("_row")
        )
        .drop("_group")
    )


def with_rank(
    summary: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``rank_no`` within ``keys``, and ``<name>_total`` for each of ``totals``."""
    return (
        with_running_totals(
            summary.withColumn("_one", F.lit(1)), keys, order, ["_one", *totals]
        )
        .withColumn("rank_no", (F.col("_one_before") + 1).cast("int"))
        .drop(
            "_one", "_one_before", "_one_total", *[f"{name}_before" for name in totals]
        )
    )


def with_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    index_col: str,
    *,
    section: Column | None = None,
) -> DataFrame:
    """Add a consecutive, 1-based ``row_no`` within ``keys``, and the group's ``row_count``.

    Rows are ordered by ``section`` if given, then by the integer position of their source record
    (``position_col``), then by their index within that record (``index_col``). These columns and
    the keys must not be null.
    """
    slice_cols = {"_block": F.shiftright(position_col, _BLOCK_BITS)}
    if section is not None:
        slice_cols = {"_section": section} | slice_cols
    sliced = materialize(rows).withColumns(slice_cols | {"_one": F.lit(1)})
    counted = _running_totals_by_slice(
        sliced, keys, list(slice_cols), [position_col, index_col], ["_one"]
    )
    return counted.select(
        *rows.columns,
        (F.col("_one_before") + 1).alias("row_no"),
        F.col("_one_total").alias("row_count"),
    )


def with_next_values(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return ``keys``, ``order`` and ``next``, a struct of the group's next ``order`` values.

    The rows are range-partitioned regardless of group size. Each partition gets a copy of the next
    partition's first row, so that ``lead`` also works across partition boundaries.
    """
    columns = [*keys, *order]
    next_values = F.lead(F.struct(*order))
    partitioned = _partition_by_range(rows.select(*columns), columns)
    # This unpartitioned window holds only one row per range.
    boundary_rows = (
        partitioned.groupBy("_range")
        .agg(F.min(F.struct(*columns)).alias("first"))
        .select(
            "first.*", F.lag("_range").over(Window.orderBy("_range")).alias("_range")
        )
    )
    window = Window.partitionBy(*keys, "_range").orderBy(*order)
    return (
        partitioned.withColumn("_own", F.lit(True))
        .unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("next", next_values.over(window))
        .filter("_own")
        .drop("_own", "_range")
    )


def get_top_n_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    salt_by: Column | str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered by ``row_no``.

    Each group is first hashed into buckets by ``salt_by`` and reduced to the top ``n`` rows per
    bucket. For ``n`` up to 1,000, Spark applies that limit before the shuffle, so salting by a
    value that adjacent rows share minimizes the data shuffled.
    """
    bucket = F.pmod(F.xxhash64(salt_by), F.lit(_TOP_N_BUCKETS))
    for partition_cols in ([*keys, bucket], keys):
        row_no = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        rows = rows.withColumn("row_no", row_no).filter(F.col("row_no") <= n)
    return rows


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``precedence`` values.

    The columns are compared in order, with nulls lowest. Using an aggregate lets Spark reduce the
    versions of a hot key before the shuffle.
    """
    other_cols = [
        verbatim(name) for name in rows.columns if name not in (*keys, *precedence)
    ]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*precedence, *other_cols)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*map(verbatim, rows.columns))
