"""Test ranked search against brute-force scoring in plain Python. All texts are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from monthwise.llm import lexical_search, queries, queries_sql
from monthwise.llm.batches import counts_to_offsets
from monthwise.llm.lexical_index import Bm25Params, build_index
from monthwise.llm.lexical_search import search_top_k, search
from monthwise.runtime.folders import materialize
from tests.llm.corpus import (
    TextGenerator,
    connect_database,
    documents,
    lower,
    edge_case_documents,
)
from tests.support import assert_matches_sql, assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower(text))


def brute_force_search(data, items, k, saturation, percent):
    term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in data if tokenize(text)
    ]
    n_docs = len(term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)

    def score(query_terms, counts):
        length_norm = saturation * (
            100 - percent + percent * counts.total() * n_docs // n_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + length_norm))
            for term in query_terms & counts.keys()
        )

    for query_id in {item_id for item_id, _ in items}:
        query_terms = {
            term
            for item_id, text in items
            if item_id == query_id
            for term in tokenize(text)
        }
        scored = [
            (doc_id, score(query_terms, counts)) for doc_id, counts in term_counts
        ]
        scored.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0] or 0))
        yield from (
            (query_id, rank, *pair)
            for rank, pair in enumerate(scored[:k], 1)
            if pair[1]
        )


def resolve_top_k(posting_lists, weights, n_docs, k, floor=1):
    sorted_lists = [
        sorted(postings.items(), key=lambda pair: -pair[1])
        for postings in posting_lists
    ]
    docs, impacts = np.array([pair for postings in sorted_lists for pair in postings]).T
    offsets = counts_to_offsets(list(map(len, posting_lists)))
    bounds = offsets[:-1], offsets[1:]
    return search_top_k(docs, impacts, *bounds, np.array(weights), n_docs, k, floor)


def test_score_bounds_resolve_to_exact_top_k_with_ties(monkeypatch):
    monkeypatch.setattr(lexical_search, "_FIRST_READ", 1)
    rng = np.random.default_rng(2)
    for _ in range(400):
        n_docs, k, floor = (int(rng.integers(1, high)) for high in (40, 8, 9))
        posting_lists = [
            {int(doc): int(rng.integers(4)) for doc in rng.integers(n_docs, size=size)}
            for size in rng.integers(1, 60, size=rng.integers(1, 6))
        ]
        weights = rng.integers(1, 4, size=len(posting_lists))
        scores = [
            sum(w * postings.get(doc, 0) for w, postings in zip(weights, posting_lists))
            for doc in range(n_docs)
        ]
        expected_docs = sorted(range(n_docs), key=lambda doc: -scores[doc])[:k]
        top_docs, top_scores, _ = resolve_top_k(
            posting_lists, weights, n_docs, k, floor
        )
        assert dict(zip(top_docs, top_scores)) == {
            doc: scores[doc] for doc in expected_docs if scores[doc] >= floor
        }


def test_search_terminates_early_on_long_posting_list():
    rare = {5: 900, 7: 800}
    common = {doc: 10_000 - doc for doc in range(10_000)}
    top_docs, _, n_read = resolve_top_k([rare, common], [1000, 1], 10_000, k=2)
    assert list(top_docs) == [5, 7] and n_read < 50
    top_docs, _, n_read = resolve_top_k(
        [rare, common], [1000, 1], 10_000, k=2, floor=10**6
    )
    assert list(top_docs) == [] and n_read == 0


@pytest.mark.parametrize("large", [False, True])
def test_ranking_matches_brute_force_with_edge_cases(
    spark, request, monkeypatch, large
):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(lexical_search, "_SCOUTING", 3)
    generator = TextGenerator(vocabulary=500)
    duplicate_text = generator.text(20)
    data = [
        (n, "every " + generator.text(generator.draw.randrange(80))) for n in range(300)
    ]
    data += (
        [(900 - n, duplicate_text) for n in range(150)]
        + [(None, duplicate_text)]
        + edge_case_documents()
    )
    data += [(1000, "Snake_case don't ÉCOLE école x\x7fy 3.14")]
    items = [(n, generator.text(12)) for n in range(12)] + [
        (20, duplicate_text),
        (21, "every"),
        (22, None),
    ]
    items += [
        (23, "?!"),
        (24, "unheardof"),
        (None, "émile Émile 😀 repeated"),
        (25, "x" * 100_000),
    ]
    items += [
        (26, "SNAKE École"),
        (26, "y 14 14"),
        (0, items[0][1]),
        (27, generator.text(5000)),
    ]
    bm25, k = (Bm25Params(12, 75), 3) if large else (Bm25Params(), 10)
    index = materialize(
        build_index(documents(spark, data), bm25, 4000 if large else 1 << 20)
    )
    result_df = search(index, documents(spark, items, ITEMS_SCHEMA), k, block_terms=100)
    expected = brute_force_search(data, items, k, bm25.saturation, bm25.length_percent)
    assert_same_rows(result_df.collect(), expected)


def test_later_rounds_prune_low_scoring_candidates(spark, monkeypatch):
    candidate_counts = []
    original = lexical_search._shard_winners

    def counting_wrapper(*args):
        candidates_df = original(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(lexical_search, "_shard_winners", counting_wrapper)
    monkeypatch.setattr(lexical_search, "_SCOUTING", 4)
    generator = TextGenerator(vocabulary=200)
    data = [(n, generator.text(30 + n % 40)) for n in range(1200)]
    items = [(n, generator.text(15)) for n in range(5)]
    index = materialize(build_index(documents(spark, data), shard_bytes=1200))
    result_df = search(index, documents(spark, items, ITEMS_SCHEMA), k=2)
    assert_same_rows(result_df.collect(), brute_force_search(data, items, 2, 8, 90))
    unpruned_count = 2 * len(items) * index.filter("term IS NULL").count()
    assert len(candidate_counts) > 3 and sum(candidate_counts) < unpruned_count / 10


def test_empty_tables(spark):
    for data, items in (
        ([], [(1, "a")]),
        ([(1, None), (2, "...")], [(1, "a")]),
        ([(1, "a")], []),
    ):
        index = materialize(build_index(documents(spark, data)))
        assert search(index, documents(spark, items, ITEMS_SCHEMA)).count() == 0


def test_query_matches_reference_sql(spark, sample):
    result_df = queries.benchmark_search(spark, sample)
    assert_matches_sql(
        result_df, queries_sql.BENCHMARK_SEARCH, connect_database(sample)
    )
