"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.runtime.sizing import is_small, useful_cores

ROWS_PER_TASK = 200_000

# Caps the broadcast list of keys to salt. Any key beyond the cap holds under 0.01% of the rows and
# is joined without salting.
_MAX_HOT_KEYS = 10_000


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left"):
        raise ValueError(f"lookup is an inner or left join, not {how!r}")


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left shuffle join a possibly skewed ``df`` to a table with few rows per key.

    Each hot key, including the null key, is salted across as many tasks as it needs, and only those
    keys' table rows are replicated. The salt is a hash of the whole row, so aggregate exact
    duplicates into counts first. The table is never broadcast, so it may be far larger in memory
    than on disk.
    """
    _validate_join_type(how)
    key_hash = F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys])
    hot_keys = (
        df.groupBy(key_hash.alias("_key"))
        .agg(F.ceil(F.count("*") / ROWS_PER_TASK).alias("_tasks"))
        .filter(F.col("_tasks") > 1)
        .orderBy(F.desc("_tasks"), "_key")
        .limit(_MAX_HOT_KEYS)
    )
    n_salts = F.coalesce("_tasks", F.lit(1))

    def with_salt_count(side: DataFrame) -> DataFrame:
        return side.withColumn("_key", key_hash).join(
            F.broadcast(hot_keys), "_key", "left"
        )

    salted = with_salt_count(df).select(
        *df.columns, F.pmod(F.xxhash64(*df.columns), n_salts).alias("_salt")
    )
    replicated = with_salt_count(table).select(
        *table.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join ``table`` if it is small enough, otherwise use :func:`salted_join`."""
    _validate_join_type(how)
    if is_small(table):
        return df.join(F.broadcast(table), list(keys), how)
    return salted_join(df, table, keys, how)


def block_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], block_by: str
) -> DataFrame:
    """Inner join a materialized ``df`` to a table with one row per key, without broadcasting.

    Rows are hash-partitioned into blocks by ``block_by``, and each block receives one copy of the
    table rows it needs. This distributes a hot key across all tasks and colocates the rows for a
    later aggregation by ``block_by``, which avoids shuffling the joined columns with every row.
    """
    n_blocks = max(useful_cores(df), df.count() // ROWS_PER_TASK)
    bucketed = df.withColumn(
        "_block", F.pmod(F.xxhash64(block_by), F.lit(n_blocks)).cast("int")
    )
    values = F.struct(*[name for name in table.columns if name not in keys]).alias(
        "_sent"
    )
    block_keys = bucketed.select(*keys, "_block").distinct()
    replicated = block_keys.join(table.select(*keys, values).hint("merge"), list(keys))
    matched_values = F.first("_sent", ignorenulls=True).over(
        Window.partitionBy(*keys, "_block")
    )
    return (
        bucketed.unionByName(replicated, allowMissingColumns=True)
        .repartitionById(n_blocks, "_block")
        .withColumn("_found", matched_values)
        .filter(F.col("_sent").isNull() & F.col("_found").isNotNull())
        .select(*df.columns, "_found.*")
    )
