"""Input size estimates that drive broadcast and repartitioning decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_BYTES = 8 << 20

# Lower and upper bounds on the stored input size per task.
_MIN_TASK_BYTES = 128 << 10
_MAX_TASK_BYTES = 64 << 20


def input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the DataFrame's inputs, using only plan statistics.

    Spark reports a very large size for inputs without statistics, so the estimate is conservative.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame fits in one task, assuming it only filters or aggregates."""
    return input_bytes(rows) <= SMALL_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small dimension table; otherwise Spark plans a shuffle join."""
    return F.broadcast(table) if is_small(table) else table


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def useful_cores(rows: DataFrame) -> int:
    """Return the parallelism that the input size justifies, capped at the cluster default."""
    return max(1, min(_default_parallelism(rows), input_bytes(rows) // _MIN_TASK_BYTES))


def repartition_for_parsing(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition rows that are expensive to parse if the scan could leave cores idle.

    Compressed documents take far longer to parse than to read, but a file with one row group is
    read by a single task. Large inputs already have enough splits and are not shuffled.
    """
    if (
        rows.isStreaming
        or input_bytes(rows) > _default_parallelism(rows) * _MAX_TASK_BYTES
    ):
        return rows
    num_partitions = useful_cores(rows)
    return rows.repartition(num_partitions, unique_key) if num_partitions > 1 else rows
