"""Exact top-k search over a lexical index, using only sorted access to its posting lists.

Implements the No Random Access (NRA) algorithm from Fagin, Lotem and Naor, "Optimal Aggregation
Algorithms for Middleware" (2001), run until the top-k scores are exact. Spark groups each shard's
posting lists with a block of queries, then merges the per-shard results. Shards are searched in
rounds of increasing size (the ``wave`` column). Scores from earlier rounds provide a threshold that
lets later rounds terminate early and prune documents that cannot reach the top k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.batches import counts_to_offsets, positions_within_runs
from monthwise.llm.lexical_index import idf_weight, extract_terms
from monthwise.operators.joins import lookup
from monthwise.operators.ordering import get_top_n_rows
from monthwise.operators.presentation import union_tables
from monthwise.runtime.folders import Workspace, materialize
from monthwise.runtime.sizing import broadcast_if_small

# Initial number of postings read from each list, and the growth factor for each subsequent read.
_FIRST_READ, _READ_GROWTH = 16, 4

# Growth factor for the shards searched per round, and the minimum shards to justify an extra round.
_SCOUTING, _FEW_SHARDS = 16, 4


def _top_k_candidate_mask(
    docs: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
) -> np.ndarray:
    """Return the ``docs`` that could still rank in the top ``k``. ``docs`` must be ascending."""
    if len(docs) <= k:
        return docs
    kth_score = np.partition(lower, -k)[-k]
    last_tied = docs[lower == kth_score][k - 1 - np.count_nonzero(lower > kth_score)]
    return docs[(upper > kth_score) | ((upper == kth_score) & (docs <= last_tied))]


def search_top_k(
    docs: np.ndarray,
    impacts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    weights: np.ndarray,
    n_docs: int,
    k: int,
    floor: int = 1,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top ``k`` documents scoring at least ``floor``, their scores and the postings read.

    ``starts`` and ``ends`` delimit the query's posting lists within ``docs`` and ``impacts``. A
    document's lower bound is the score accumulated so far; its upper bound adds the next impact of
    each list in which it has not been seen. A list is only advanced while some candidate has not
    been seen in it. Ties go to the lower document number.
    """
    cursors, read_size = starts.copy(), _FIRST_READ
    candidates = np.arange(n_docs)
    lower = np.zeros(n_docs, np.int64)
    seen_docs = seen_lists = np.zeros(0, np.int64)
    while True:
        next_scores = (
            weights * impacts[np.minimum(cursors, ends - 1)] * (cursors < ends)
        )
        upper = lower + next_scores.sum()
        np.subtract.at(upper, seen_docs, next_scores[seen_lists])
        candidates = candidates[upper[candidates] >= floor]
        candidates = _top_k_candidate_mask(
            candidates, lower[candidates], upper[candidates], k
        )
        if (lower[candidates] == upper[candidates]).all():
            return candidates, lower[candidates], int((cursors - starts).sum())

        is_candidate = np.zeros(n_docs, bool)
        is_candidate[candidates] = True
        seen_docs, seen_lists = (
            seen[is_candidate[seen_docs]] for seen in (seen_docs, seen_lists)
        )
        needs_read = np.bincount(seen_lists, minlength=len(starts)) < len(candidates)
        lengths = np.minimum(ends - cursors, read_size) * needs_read
        list_ids = np.repeat(np.arange(len(starts)), lengths)
        positions = cursors[list_ids] + positions_within_runs(lengths)
        candidate_mask = is_candidate[docs[positions]]
        list_ids = list_ids[candidate_mask]
        positions = positions[candidate_mask]
        np.add.at(lower, docs[positions], weights[list_ids] * impacts[positions])
        seen_docs, seen_lists = np.append(seen_docs, docs[positions]), np.append(
            seen_lists, list_ids
        )
        cursors = cursors + lengths
        read_size = read_size * _READ_GROWTH


def _search_shard(lists: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` in one shard. ``askers`` holds the queries that use each list."""
    docs, impacts = (
        pc.list_flatten(lists[name]).to_numpy() for name in ("docs", "impacts")
    )
    docs, n_docs = docs.astype(np.int64), int(docs.max()) + 1
    offsets = counts_to_offsets(pc.list_value_length(lists["docs"]).to_numpy())
    weights = lists["weight"].to_numpy()
    list_queries = lists["askers"].combine_chunks()
    item_ids, thresholds = list_queries.flatten().flatten()
    item_ids = item_ids.dictionary_encode("encode")
    list_ids = list_queries.value_parent_indices().to_numpy()
    query_codes = item_ids.indices.to_numpy()
    by_query = np.split(
        np.argsort(query_codes), counts_to_offsets(np.bincount(query_codes))[1:-1]
    )

    def search_query(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        query_lists = list_ids[entries]
        floor = thresholds[entries[0]].as_py()
        bounds = offsets[query_lists], offsets[query_lists + 1]
        return search_top_k(
            docs, impacts, *bounds, weights[query_lists], n_docs, k, floor
        )

    top_docs, scores, _ = zip(*map(search_query, by_query))
    query_indices = np.repeat(np.arange(len(top_docs)), list(map(len, top_docs)))
    return pa.table(
        {
            "item_id": item_ids.dictionary.take(query_indices),
            "shard": pa.repeat(lists["shard"][0], len(query_indices)),
            "doc_no": np.concatenate(top_docs).astype(np.int32),
            "score": np.concatenate(scores),
        }
    )


def _shard_winners(
    lists: DataFrame, asked: DataFrame, k: int, work: Workspace
) -> DataFrame:
    """Return up to ``k`` documents per query and shard that score at least the query's ``floor``."""
    term_queries = F.collect_list(F.struct("item_id", "floor")).alias("askers")
    requests = work.store(asked.groupBy("block", "term", "weight").agg(term_queries))
    schema = (
        f"item_id {asked.schema['item_id'].dataType.simpleString()}, "
        "shard bigint, doc_no int, score bigint"
    )
    grouped = lookup(lists, requests, ["term"]).groupBy("shard", "block")
    return work.store(
        grouped.applyInArrow(lambda group: _search_shard(group, k), schema)
    )


def _assign_search_rounds(n_shards: int) -> tuple[int, Column]:
    """Return the number of rounds and a column that hashes each shard to a zero-based round."""
    strides = [_SCOUTING]
    while strides[-1] * _SCOUTING * _FEW_SHARDS <= n_shards:
        strides.append(strides[-1] * _SCOUTING)
    shard_hash = F.xxhash64("shard")
    return len(strides) + 1, sum(
        (shard_hash % stride != 0).cast("int") for stride in strides
    )


def _with_score_thresholds(
    asked: DataFrame, results: list[DataFrame], k: int
) -> DataFrame:
    """Add each query's ``floor``: the ``k``-th best score from earlier rounds, defaulting to 1."""
    if not results:
        return asked.withColumn("floor", F.lit(1))
    # Wrap the id in a struct to make the join null-safe.
    join_key = F.struct("item_id").alias("query")
    thresholds = (
        get_top_n_rows(
            union_tables(results), ["item_id"], [F.desc("score")], k, "shard"
        )
        .filter(F.col("row_no") == k)
        .select(join_key, F.col("score").alias("floor"))
    )
    return (
        asked.select("*", join_key).join(thresholds, "query", "left").fillna(1, "floor")
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, block_terms: int = 100_000
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` documents.

    ``index`` is a persisted result of ``build_index``, and ``queries`` has ``item_id`` and ``text``
    columns. A score is the sum of weight times impact over the query's distinct terms, and must be
    positive. Ties are ranked by ascending ``doc_id``, nulls last. The search is exact, even for
    very frequent terms. Each task holds one shard's posting lists and about ``block_terms`` query
    terms. Apart from ties, the number of results to merge is logarithmic in the number of shards.

    Rows that share an ``item_id``, including null, form one query with all their terms. A query
    with no indexed terms returns no rows, as does any query against an empty index. Other columns
    are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    shard_doc_ids = index.filter(F.col("term").isNull()).select("shard", "doc_ids")
    n_shards, n_documents = shard_doc_ids.agg(
        F.count("*"), F.sum(F.size("doc_ids"))
    ).first()
    n_rounds, shard_round = _assign_search_rounds(n_shards)
    with Workspace() as work:
        tokenized = queries.select("item_id", extract_terms("text").alias("terms"))
        query_terms = work.store(
            tokenized.select("item_id", F.explode("terms").alias("term")).distinct()
        )
        distinct_terms = broadcast_if_small(query_terms.select("term").distinct())
        postings = index.drop("doc_ids").join(distinct_terms, "term", "left_semi")
        postings = work.store(postings.withColumn("wave", shard_round))
        weight = idf_weight(F.sum(F.size("docs")), n_documents or 0).alias("weight")
        weights = postings.groupBy("term").agg(weight).filter(F.col("weight") > 0)
        block = F.pmod(
            F.xxhash64("item_id"), F.lit(query_terms.count() // block_terms + 1)
        )
        weighted_terms = work.store(
            lookup(query_terms, work.store(weights), ["term"]).withColumn(
                "block", block
            )
        )

        results: list[DataFrame] = []
        for round_no in range(n_rounds):
            with_thresholds = _with_score_thresholds(weighted_terms, results, k)
            results.append(
                _shard_winners(
                    postings.filter(F.col("wave") == round_no), with_thresholds, k, work
                )
            )

        hits = (
            union_tables(results)
            .join(shard_doc_ids, "shard")
            .withColumn("doc_id", F.get("doc_ids", "doc_no"))
        )
        sort_order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        top_hits = get_top_n_rows(
            hits.drop("doc_ids"), ["item_id"], sort_order, k, "shard"
        )
        return materialize(
            top_hits.select("item_id", F.col("row_no").alias("rank"), "doc_id", "score")
        )
