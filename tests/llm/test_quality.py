"""Test quality metrics against a Python reference, and filter decisions against held-out labels."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
import xxhash

from monthwise.llm import queries
from monthwise.llm.quality import (
    fit_log_ratios,
    evaluate_quality,
    filter_by_quality,
    select_trusted_documents,
)
from monthwise.llm.tables import read_corpus
from monthwise.sources.tables import literal_table
from tests.llm.corpus import (
    assert_no_python_udfs,
    connect_database,
    documents,
    edge_case_documents,
    words,
)
from tests.support import assert_same_rows, physical_plan, rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text):
    tokens = words(text)
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_metrics_match_python_reference_with_edge_cases(spark):
    rng, fragments = random.Random(8), [
        "a ",
        "b ",
        "A ",
        "é😀 ",
        "<#> ",
        "\n",
        "\r\n",
        "\x0b",
        "c",
    ]
    boundary_text = " ".join([*"abcde", *map(str, range(40)), *"abcde"])
    data = edge_case_documents() + [
        (500, boundary_text),
        (501, boundary_text.replace(" 7", "")),
    ]
    data += [(n, "".join(rng.choices(fragments, k=n))) for n in range(300)]
    result_df = evaluate_quality(documents(spark, data), [0.0])
    expected = [
        (
            doc_id,
            *reference_quality_metrics(text),
            not reference_quality_metrics(text)[-1],
        )
        for doc_id, text in data
    ]
    assert_same_rows(rows(result_df, "doc_id", *METRIC_COLUMNS, "kept"), expected)
    assert not reference_quality_metrics(boundary_text)[
        -1
    ] and "Exchange" not in physical_plan(result_df)
    assert_no_python_udfs(result_df)


def test_log_ratio_is_averaged_over_ngrams(spark):
    raw_df = documents(spark, [(1, "a b"), (2, "c c")])
    trusted_df = documents(spark, [(1, "a b")])
    result_df = evaluate_quality(raw_df, fit_log_ratios(raw_df, trusted_df, prior=1))
    expected = [math.log(2 / 1.5), (2 * math.log(1 / 2) + math.log(1 / 1.5)) / 3]
    assert [row[1] for row in rows(result_df, "doc_id", "log_ratio")] == pytest.approx(
        expected, 1e-3
    )


def test_trusted_documents_exclude_conflicting_labels_and_respect_limit(spark):
    label_rows = [(1, 1), (1, 0), (2, None), (None, 1), (3, 1), (3, 1), (4, 1), (5, 1)]
    labels = literal_table(spark, label_rows, "doc_id bigint, quality int")
    docs = documents(spark, [(n, "text") for n in (None, 1, 2, 3, 4, 5)])
    assert rows(select_trusted_documents(docs, labels), "doc_id") == [(3,), (4,), (5,)]
    assert select_trusted_documents(docs, labels.dropna(), max_documents=2).count() == 2


def test_filter_decisions_agree_with_held_out_labels(spark, sample):
    docs = read_corpus(spark, sample)
    labels = read_corpus(spark, sample, "labels")
    log_ratios = fit_log_ratios(
        docs, select_trusted_documents(docs, labels.where("doc_id % 2 = 0"))
    )
    held_out_pdf = (
        evaluate_quality(docs, log_ratios)
        .join(labels.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    keep_rates = (
        held_out_pdf[~held_out_pdf["base_failed"]].groupby("quality")["kept"].mean()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, " ".join("abcdefghij")), (2, "a")])
    assert evaluate_quality(empty_df, fit_log_ratios(empty_df, empty_df)).count() == 0
    assert (
        rows(filter_by_quality(docs, fit_log_ratios(docs, empty_df))) == rows(docs)[:1]
    )


def test_query_matches_python_reference(spark, sample):
    def hash_ngrams(text):
        tokens = words(text) + re.findall(r"[!-/:-@\[-`{-~]+", text)
        hashes = [xxhash.xxh64_intdigest(token.encode(), seed=42) for token in tokens]
        return [h % 2**16 for h in hashes + [a ^ b << 1 for a, b in pairwise(hashes)]]

    sql = "SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id)"
    data = [
        (*row, hash_ngrams(row[1]))
        for row in sorted(connect_database(sample).sql(sql).fetchall())
    ]
    raw_counts = Counter(bucket for *_, buckets in data for bucket in buckets)
    trusted_counts = Counter(
        bucket for *_, quality, buckets in data if quality for bucket in buckets
    )
    scale = trusted_counts.total() / raw_counts.total()
    weights = {
        bucket: math.log((trusted_counts[bucket] + 4) / (n * scale + 4))
        for bucket, n in raw_counts.items()
    }

    def build_expected_row(doc_id, text, _, buckets):
        metrics = reference_quality_metrics(text)
        log_ratio = sum(map(weights.get, buckets)) / max(len(buckets), 1)
        is_kept = not metrics[-1] and log_ratio >= math.log(3 / 4)
        return doc_id, *metrics, is_kept, pytest.approx(log_ratio, abs=1e-4)

    assert rows(queries.quality_verdicts(spark, sample)) == [
        build_expected_row(*row) for row in data
    ]
