"""Test the pairwise ranker against a dense solver and held-out labels. All texts are synthetic."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from monthwise.llm import quality_ranker, queries
from monthwise.llm.quality_ranker import (
    Ranker,
    fit_ranker,
    drop_lowest_scoring,
    pass_score,
    build_preference_pairs,
    score_documents,
    find_strength_threshold,
)
from monthwise.llm.text_features import N_FEATURES, extract_text_features
from monthwise.sources.tables import literal_table
from tests.llm.corpus import (
    TextGenerator,
    connect_database,
    documents,
    lower,
    edge_case_documents,
    words,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, quality int"
PAIRS_SCHEMA = "winner bigint, loser bigint"
RATINGS_SCHEMA = "doc_id bigint, strength double"


def test_features_use_full_text_and_are_batch_independent():
    texts = [text for _, text in edge_case_documents()] + [
        "a b A b a b a c",
        "x " * 9000 + "y",
    ]
    batch_features = extract_text_features(pa.array(texts))
    assert (
        batch_features.shape == (len(texts), N_FEATURES)
        and 0 <= batch_features.min() <= batch_features.max() <= 1
    )
    for text, features in zip(texts, batch_features):
        assert (
            extract_text_features(pa.array([text], pa.string()))[0] == features
        ).all()
        tokens = words(lower(text))
        for length, repeat_ratio in zip((1, 2, 5), features[-7:-4]):
            ngrams = [
                tuple(tokens[n : n + length]) for n in range(len(tokens) - length + 1)
            ]
            assert repeat_ratio == pytest.approx(
                (len(ngrams) - len(set(ngrams))) / max(len(ngrams), 1)
            )


def test_preference_pairs_cover_both_labels_without_cross_join(spark):
    data = [(n, int(n >= 4)) for n in range(20)]
    data += [(0, 0), (None, 1), (50, None), (51, 7), (52, 0), (52, 1)]
    labels = literal_table(spark, data, LABELS_SCHEMA).withColumn(
        "seat", F.lit("extra")
    )
    pairs = rows(build_preference_pairs(labels))
    assert len(set(pairs)) == len(pairs) == 2 * 16
    assert [set(side) for side in zip(*pairs)] == [set(range(4, 20)), set(range(4))]
    assert (
        len(
            {
                winner
                for winner, _ in rows(build_preference_pairs(labels, max_per_label=5))
            }
        )
        == 5
    )
    assert rows(build_preference_pairs(labels.filter("quality = 1"))) == []


def test_fit_minimises_pairwise_loss(spark, as_if_large):
    generator = TextGenerator()
    texts = [
        generator.text(30) + " $$$" * generator.draw.randrange(12) for _ in range(30)
    ] + [None, ""]
    pairs = [tuple(generator.draw.sample(range(len(texts)), 2)) for _ in range(80)] + [
        (3, 4)
    ] * 5
    docs = documents(spark, [*enumerate(texts), (3, texts[3]), (None, "nameless")])
    pairs_df = literal_table(spark, [*pairs, (None, 1), (1, 999)], PAIRS_SCHEMA)
    fitted_weights = fit_ranker(docs, pairs_df, penalty=0.01).weights

    features = extract_text_features(pa.array(texts)).astype(float)
    diffs = np.array([features[winner] - features[loser] for winner, loser in pairs])
    expected_weights = np.zeros(N_FEATURES)
    for _ in range(8):
        misrank_prob = 1 / (1 + np.exp(diffs @ expected_weights))
        hessian = (diffs.T * misrank_prob * (1 - misrank_prob)) @ diffs / len(
            pairs
        ) + 0.01 * np.eye(len(expected_weights))
        expected_weights += np.linalg.solve(
            hessian, diffs.T @ misrank_prob / len(pairs) - 0.01 * expected_weights
        )
    assert diffs @ fitted_weights == pytest.approx(diffs @ expected_weights, abs=0.02)


def test_threshold_is_a_quantile_of_all_rows(spark, as_if_large):
    strengths = [-3.0, -1.0, -1.0, -1.0, 0.5, 2.0, 2.0, 4.0, 5.0, 6.0]
    scored_df = literal_table(spark, enumerate(strengths), RATINGS_SCHEMA)
    for quantile, threshold in {
        0: -3.0,
        0.1: -1.0,
        0.39: -1.0,
        0.4: 0.5,
        1: 6.0,
    }.items():
        assert find_strength_threshold(scored_df, quantile) == threshold
    passed_df = scored_df.filter(
        pass_score(F.col("strength"), 0.5) >= quality_ranker.PASS_THRESHOLD
    )
    assert rows(passed_df, "doc_id") == [(n,) for n in range(4, 10)]
    with pytest.raises(ValueError, match="either"):
        find_strength_threshold(scored_df)


def test_threshold_from_labels_minimises_misclassifications(spark):
    scored_df = literal_table(spark, [(n, float(n)) for n in range(10)], RATINGS_SCHEMA)

    def find_threshold(*labels):
        return find_strength_threshold(
            scored_df, labels=literal_table(spark, labels, LABELS_SCHEMA)
        )

    assert find_threshold((0, 0), (1, 0), (6, 1), (7, 1), (8, 0), (9, 1)) == 4
    assert find_threshold((5, 1)) == find_threshold() == 0


def test_edge_case_rows_are_scored_and_filtering_preserves_schema(spark):
    weights = np.random.default_rng(1).standard_normal(N_FEATURES)
    data = edge_case_documents()
    ranker = Ranker(weights)
    docs = documents(spark, data).withColumn("strength", F.lit("extra"))
    strengths = (
        extract_text_features(pa.array([text for _, text in data])) @ weights
    ).round(3)
    expected_df = literal_table(
        spark, zip([n for n, _ in data], strengths), RATINGS_SCHEMA
    )
    assert rows(score_documents(docs, ranker)) == rows(expected_df)
    filtered_df = drop_lowest_scoring(docs, ranker, 0.5)
    threshold = sorted(strengths)[math.floor(0.5 * len(data))]
    assert (
        filtered_df.dtypes == docs.dtypes
        and filtered_df.count() == (strengths >= threshold).sum()
    )


def test_empty_tables(spark):
    docs = documents(spark, [])
    labels = literal_table(spark, [], LABELS_SCHEMA)
    ranker = fit_ranker(docs, build_preference_pairs(labels))
    assert (
        not ranker.weights.any() and drop_lowest_scoring(docs, ranker, 0.5).count() == 0
    )
    assert find_strength_threshold(score_documents(docs, ranker), labels=labels) == 0


def test_query_predicts_held_out_labels(spark, sample, tmp_path):
    labels = dict(
        connect_database(sample).sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    held_out = {n for n in range(10_000) if zlib.crc32(str(n).encode()) % 4 == 2}
    # Flip the held-out labels so that any leakage into training would degrade the predictions.
    input_labels = [
        (n, 1 - label if n in held_out else label) for n, label in labels.items()
    ]
    input_labels += [(n, 0) for n in held_out - labels.keys()]
    literal_table(spark, input_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")

    predictions = queries.quality_scores(spark, str(tmp_path)).collect()
    assert [(len(predictions),)] == connect_database(sample).sql(
        "SELECT count(*) FROM documents"
    ).fetchall()
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.7) for row in predictions
    )
    assert all(row.held_out == (row.doc_id in held_out) for row in predictions)
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        eval_rows = [
            row
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in eval_rows]) >= min_recall
