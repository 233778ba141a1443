"""Partition sizing for jobs that hold most of their rows in memory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from monthwise.runtime.session import temporary_settings
from monthwise.runtime.sizing import input_bytes

# Maximum compressed input for a task that holds nearly all of its rows in memory, where narrow
# rows expand to roughly 20x their stored size.
_HELD_TASK_BYTES = 16 << 20
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# The size that Spark reports for an input without statistics.
_UNKNOWN_BYTES = 2**63 - 1

# Size estimates can be far too high, so cap the partition count. Only the session config can
# exceed this cap.
_MAX_PARTITIONS = 1 << 15


def _get_capped_bytes(spark: SparkSession, setting: str, limit: int) -> int:
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return min(limit, java_utils.byteStringAsBytes(spark.conf.get(setting, str(limit))))


@contextmanager
def small_tasks(inputs: Sequence[DataFrame]) -> Iterator[None]:
    """Temporarily cap partition sizes and scale shuffle partitions with the input size.

    Intended for high-cardinality aggregations. Spark sizes tasks by compressed bytes, so each task
    would otherwise hold millions of groups. Settings that already give smaller tasks are preserved.
    """
    spark = inputs[0].sparkSession
    size_limits = {
        name: _get_capped_bytes(spark, name, _HELD_TASK_BYTES)
        for name in _TASK_SIZE_SETTINGS
    }
    known_bytes = sum(
        size for size in map(input_bytes, inputs) if size < _UNKNOWN_BYTES
    )
    num_partitions = min(known_bytes // _HELD_TASK_BYTES, _MAX_PARTITIONS)
    settings = size_limits | {
        _PARTITIONS_SETTING: max(
            num_partitions, int(spark.conf.get(_PARTITIONS_SETTING))
        )
    }
    with temporary_settings(
        spark, {name: str(value) for name, value in settings.items()}
    ):
        yield
