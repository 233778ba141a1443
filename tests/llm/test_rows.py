"""Tests for top-k selection, skew joins and key exclusion against a full sort and a plain join."""

import pytest
from pyspark.sql import functions as F

from monthwise.llm import rows as row_joins
from monthwise.llm.rows import (
    _top_k_candidates,
    exclude_keys,
    top_k_by_weight,
    skew_join,
    row_key,
)
from monthwise.runtime import sizing
from monthwise.runtime.folders import materialize
from tests.llm.corpus import documents, edge_case_documents
from tests.support import assert_same_rows, physical_plan, rows


@pytest.fixture
def weights(spark):
    """Return 20 keys with distinct high weights, followed by 5,000 keys with equal weight."""
    return spark.range(5020, numPartitions=7).withColumn(
        "weight", F.greatest(21 - F.col("id"), F.lit(1))
    )


@pytest.mark.parametrize("limit", [0, 1, 20, 21, 300, 5020, 9000])
def test_top_k_matches_full_sort(weights, limit):
    sorted_rows = weights.orderBy(F.desc("weight"), F.xxhash64("id")).collect()
    assert (
        top_k_by_weight(weights, ["id"], "weight", limit).collect()
        == sorted_rows[:limit]
    )


def test_top_k_candidate_count_is_bounded_with_many_ties(weights):
    assert (
        50 <= _top_k_candidates(weights, "weight", F.xxhash64("id"), 50).count() <= 400
    )


def test_top_k_returns_no_rows_for_empty_input(weights):
    assert (
        top_k_by_weight(weights.filter("id < 0"), ["id"], "weight", 5).collect() == []
    )


def test_skew_join_matches_plain_join_with_ties_at_hot_key_cutoff(
    spark, weights, monkeypatch
):
    monkeypatch.setattr(row_joins, "HOT_KEYS", 30)
    skewed_df = spark.range(6000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id END AS id", "id AS row_no"
    )
    joined_df = skew_join(skewed_df, weights, ["id"], "weight", spread_by="row_no")
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(weights, "id").collect()
    )


@pytest.mark.parametrize("small", [True, False])
def test_exclude_keys_shuffles_only_when_key_table_is_large(spark, monkeypatch, small):
    if not small:
        monkeypatch.setattr(sizing, "SMALL_BYTES", -1)
    data = edge_case_documents()
    excluded = [(None, None), data[0], data[-2], data[-2]]
    docs_df = materialize(documents(spark, data))
    filtered_df = exclude_keys(
        docs_df,
        materialize(documents(spark, excluded).select(row_key().alias("row_key"))),
    )
    assert ("hashpartitioning" in physical_plan(filtered_df)) != small
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        rows(filtered_df, "doc_id", "text"),
        [row for row in data if row not in excluded],
    )
