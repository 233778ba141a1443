"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.runtime.folders import materialize
from monthwise.runtime.session import temporary_settings

# A sketch with 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
PRECISION = 14

# By default, a task falls back to sort-based aggregation once it sees more than 128 groups.
_SKETCH_AGG_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192"}


def build_distinct_sketches(
    df: DataFrame, keys: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Build and materialize one HLL ``sketch`` of the distinct values in each group."""
    # Hash the values first, because sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(value_col), PRECISION).alias("sketch")
    with temporary_settings(df.sparkSession, _SKETCH_AGG_CONF):
        return materialize(df.groupBy(*keys).agg(sketch))


def estimate_union_cardinality() -> Column:
    """Return an aggregate that unions a group's sketches and estimates the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))
