"""Helpers for joining computed attributes back to source rows, whatever their other columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.columns import verbatim
from monthwise.runtime.sizing import is_small

# Maximum keys that ``skew_join`` broadcasts. Any other key has at most 1/10,000 of total weight.
HOT_KEYS = 10_000


def row_key(*extra_columns: str) -> Column:
    """Build a join key that identifies a document row even if its id is null or duplicated.

    Rows with the same id, text and ``extra_columns`` share a key, and so get the same attributes.
    """
    return F.struct(
        F.col("doc_id"), F.xxhash64("text").alias("text_hash"), *extra_columns
    )


def _other_columns(df: DataFrame, names: Sequence[str]) -> list[Column]:
    return [verbatim(name) for name in df.columns if name.lower() not in names]


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct is expanded by a generator so that downstream filters do not re-evaluate it.
    """
    names = df.select(fields.alias("fields")).schema["fields"].dataType.names
    return df.select(*_other_columns(df, names), F.inline_outer(F.array(fields)))


def _attribute_columns(attributes: DataFrame) -> list[str]:
    return [name for name in attributes.columns if name not in ("row_key", "repeated")]


def _join_on_row_key(
    docs: DataFrame, attributes: DataFrame, how: str, hint: str = "shuffle_hash"
) -> DataFrame:
    """Join documents to their attributes, packing each into a struct to avoid name collisions.

    The narrow attributes table is the build side of a hash join, so document text is never sorted.
    """
    join_key = row_key(*attributes.schema["row_key"].dataType.names[2:]).alias(
        "row_key"
    )
    packed = docs.select(
        join_key,
        F.struct(*_other_columns(docs, _attribute_columns(attributes))).alias("_doc"),
    )
    return packed.join(attributes.hint(hint), "row_key", how)


def join_attributes(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left-join ``attributes`` to documents on ``row_key``, replacing same-named columns."""
    return _join_on_row_key(docs, attributes, "left").select(
        "_doc.*", *_attribute_columns(attributes)
    )


def join_attributes_deduplicated(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return one document row for each row of ``attributes``.

    Only keys flagged in its ``repeated`` column incur the cost of deduplication.
    """
    joined = _join_on_row_key(docs, attributes, "inner")
    representative = F.min_by("_doc", F.xxhash64(F.col("_doc").cast("string"))).alias(
        "_doc"
    )
    deduplicated = (
        joined.filter("repeated").groupBy(*attributes.columns).agg(representative)
    )
    return (
        joined.filter(~F.col("repeated"))
        .unionByName(deduplicated)
        .select("_doc.*", *_attribute_columns(attributes))
    )


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in the materialized ``keys`` table.

    If that table is small enough it is broadcast, so no text is shuffled.
    """
    hint = "broadcast" if is_small(keys) else "shuffle_hash"
    return _join_on_row_key(docs, keys.select("row_key"), "left_anti", hint).select(
        "_doc.*"
    )


def select_row_attributes(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and attributes (null if unmatched) without shuffling text."""
    keys = docs.select(row_key().alias("row_key"))
    return keys.join(attributes, "row_key", "left").select(
        "row_key.doc_id", *_attribute_columns(attributes)
    )


def _top_k_candidates(
    table: DataFrame, weight: str, draw: Column, limit: int
) -> DataFrame:
    """Return the rows above the weight at rank ``limit``, plus a large enough sample of ties."""
    histogram = (
        table.groupBy(weight).count().orderBy(F.desc(weight)).limit(limit).collect()
    )
    remaining = limit
    for weight_value, row_count in histogram:
        if row_count >= remaining:
            # With this margin, the probability of sampling too few ties is below 1 in 10**40.
            sample_fraction = (2 * remaining + 200) / row_count
            hash_threshold = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63
            is_sampled_tie = (F.col(weight) == weight_value) & (draw <= hash_threshold)
            return table.filter((F.col(weight) > weight_value) | is_sampled_tie)
        remaining -= row_count
    return table


def top_k_by_weight(
    table: DataFrame, keys: Sequence[str], weight: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows by weight, breaking ties by a hash of the key.

    ``table`` must be materialized and have one row per key. A plain top-k sends ``limit`` rows from
    every partition to one task. Here a weight histogram determines the cutoff first, so that task
    reads at most about twice ``limit`` rows in total.
    """
    key_hash = F.xxhash64(*keys)
    return (
        _top_k_candidates(table, weight, key_hash, limit)
        .orderBy(F.desc(weight), key_hash, *keys)
        .limit(limit)
    )


def skew_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], weight: str, spread_by: str
) -> DataFrame:
    """Inner-join to a materialized lookup table with one narrow row, and a ``weight``, per key.

    Hot keys (those with the highest weights) use a broadcast join, and their rows are then salted
    by the ``spread_by`` column to distribute them evenly. Only the other keys are matched in the
    shuffle join.
    """
    values = F.struct(*[name for name in table.columns if name not in keys])
    hot_lookup = top_k_by_weight(table, keys, weight, HOT_KEYS).select(
        *keys, values.alias("_hot")
    )
    # Avoid a constant salt, which Catalyst would remove from the join key and turn into a filter.
    default_salt = F.hash(*keys) % 2
    cold_lookup = table.select(
        *keys, default_salt.alias("_salt"), values.alias("_cold")
    )
    salt = F.when(F.col("_hot").isNull(), default_salt).otherwise(F.hash(spread_by))
    return (
        df.join(F.broadcast(hot_lookup), list(keys), "left")
        .withColumn("_salt", salt)
        .join(cold_lookup, [*keys, "_salt"], "left")
        .withColumn("_found", F.coalesce("_hot", "_cold"))
        .filter(F.col("_found").isNotNull())
        .select(*df.columns, "_found.*")
    )
