"""Tests for the ML models: holdout performance, determinism and absence of data leakage."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise import Period
from monthwise.models import theme_discovery
from monthwise.models.detractors import TERMS, detractor_odds
from monthwise.models.propensity import predict_open_propensity
from monthwise.models.theme_classifier import classify_comments, predict_themes
from monthwise.queries import (
    campaigns,
    campaigns_sql,
    doubts,
    doubts_sql,
    experience,
    experience_sql,
    surveys,
)
from monthwise.sources.stored import StoredTable
from monthwise.sources.tables import literal_table, read_tables
from tests.support import assert_matches_sql, connect_duckdb, rows

MARCH = Period(2026, 3)
WORDS = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)]


def test_discovered_themes_align_with_analyst_labels(spark, large_sample, tmp_path):
    clustered_df = doubts.theme_discovery(spark, large_sample, output=str(tmp_path))
    keys_sql = (
        f"SELECT survey, mention_no, row_seq FROM ({doubts_sql.NUMBERED_MENTIONS})"
    )
    assert_matches_sql(
        clustered_df.drop("theme_no", "theme_name"), keys_sql, large_sample
    )

    themes_by_survey = defaultdict(list)
    for survey, *theme in rows(StoredTable(spark, f"{tmp_path}/themes").read()):
        themes_by_survey[survey].append(theme)
    for survey, themes in themes_by_survey.items():
        theme_numbers, names, sizes, percentages = zip(*themes)
        assert theme_numbers == tuple(range(1, 9)) and len(set(names) - {""}) == 8
        assert list(sizes) == sorted(sizes, reverse=True)
        assert sum(percentages) == pytest.approx(100, abs=0.5)

    labels = connect_duckdb(large_sample).sql(f"""SELECT row_seq, coded_theme
            FROM ({doubts_sql.NUMBERED_MENTIONS}) JOIN survey_responses USING (row_seq)
            WHERE source = 'text' AND coded_theme IS NOT NULL""")
    labeled_pdf = (
        clustered_df.toPandas()
        .merge(labels.df())
        .groupby("survey")
        .filter(lambda s: len(s) >= 200)
    )
    assert labeled_pdf["survey"].nunique() >= 2
    for survey, mentions in labeled_pdf.groupby("survey"):
        counts = mentions.value_counts(["theme_no", "coded_theme"])
        matched_count = counts.groupby("theme_no").max().sum()
        majority_class_count = counts.groupby("coded_theme").sum().max()
        assert (matched_count - majority_class_count) / len(mentions) >= 0.15, survey


def test_discovery_separates_topics_with_large_vocabulary(spark):
    rng = random.Random(1)
    topics = [WORDS[topic:4800:8] for topic in range(8)]
    data = [("s", n % 8, " ".join(rng.sample(topics[n % 8], 4))) for n in range(12_000)]
    mentions = literal_table(spark, data, "survey string, topic int, mention string")
    actual = rows(
        theme_discovery.discover_themes(mentions).groupBy("theme_no", "topic").count()
    )
    assert [(theme_no, count) for theme_no, _, count in actual] == [
        (n, 1500) for n in range(1, 9)
    ]


def test_discovery_handles_few_distinct_texts_and_texts_without_tokens(spark):
    texts_by_survey = {
        "alike": [f"pedido número {n}" for n in range(50)],
        "few": ["Frete caro", "FRETE CARO", "frete cáro", "prazo longo"] * 30,
        "one": ["🙂🙂🙂🙂🙂🙂"],
        "wordless": [f"{n}?!" for n in range(50)],
    }
    data = [
        (survey, text, text)
        for survey, texts in texts_by_survey.items()
        for text in texts
    ]
    mentions = literal_table(
        spark, data, "survey string, written string, mention string"
    )
    actual = rows(theme_discovery.discover_themes(mentions))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in data)
    for col_index in (2, 3):
        theme_counts = Counter(
            survey for survey, _ in {(row[0], row[col_index]) for row in actual}
        )
        assert theme_counts == {"alike": 8, "few": 2, "one": 1, "wordless": 8}
    assert {row[2] for row in actual if row[1].lower().startswith("frete")} == {1}
    assert rows(theme_discovery.discover_themes(mentions.repartition(5))) == actual


def test_discovery_training_does_not_broadcast_texts_or_tokens(spark, step_plans):
    data = [("s", " ".join(WORDS[n : n + 4])) for n in range(40)]
    theme_discovery.discover_themes(
        literal_table(spark, data, "survey string, mention string"), 2
    )
    # Skip the last step: it joins the final labels, which have their own size check.
    training_plans = "\n".join(step_plans[:-1])
    assert set(re.findall(r"(\w+Join) \[[^\]]*text_id", training_plans)) == {
        "SortMergeJoin"
    }


@pytest.mark.parametrize("size", ["sample", "large_sample"])
def test_classifier_is_accurate_on_holdout_month(spark, request, size):
    source = request.getfixturevalue(size)
    predictions = doubts.theme_classifier(spark, source)
    comments = predictions.drop("predicted_theme", "confidence")
    assert_matches_sql(comments, doubts_sql.MONTH_COMMENTS, source)
    predictions_pdf = predictions.toPandas()
    labeled_pdf = predictions_pdf.dropna(subset="coded_theme")
    assert predictions_pdf["confidence"].between(0, 1).all() and len(labeled_pdf) >= 100
    assert (labeled_pdf["coded_theme"] == labeled_pdf["predicted_theme"]).mean() >= 0.75


def test_classifier_matches_naive_bayes_posteriors(spark):
    labeled_rows = [("a", ["fee", "high"]), ("a", ["fee"]), ("b", ["late"])]
    train_df = literal_table(spark, labeled_rows, "theme string, words array<string>")
    test_df = literal_table(
        spark, [(1, ["late", "new"]), (2, [])], "id int, words array<string>"
    )
    score_a, score_b = 2 / 3 * 1 / 6, 1 / 3 * 2 / 4
    assert rows(predict_themes(train_df, test_df)) == [
        (1, "b", pytest.approx(score_b / (score_a + score_b))),
        (2, "a", pytest.approx(2 / 3)),
    ]


def test_classifier_does_not_cap_vocabulary_size_or_class_count(spark):
    labeled_rows = [(theme, WORDS[:6000]) for theme in "aabb"] + [
        ("a", ["left"]),
        ("b", ["right"]),
    ]
    train_df = literal_table(spark, labeled_rows, "theme string, words array<string>")
    test_df = literal_table(
        spark, [(1, ["left"]), (2, ["right"])], "id int, words array<string>"
    )
    assert rows(predict_themes(train_df, test_df), "id", "predicted_theme") == [
        (1, "a"),
        (2, "b"),
    ]
    many_themes_df = literal_table(
        spark, [(word, [word]) for word in WORDS[:1200]], train_df.schema
    )
    last_theme_df = many_themes_df.where(F.col("theme") == WORDS[1199])
    assert rows(predict_themes(many_themes_df, last_theme_df), "predicted_theme") == [
        (WORDS[1199],)
    ]


def test_classifier_trains_only_on_prior_months(spark, messy):
    responses, specs = surveys.survey_tables(spark, messy)

    def get_predictions(df):
        return rows(
            classify_comments(df, specs, MARCH),
            "row_seq",
            "predicted_theme",
            "confidence",
        )

    in_march = F.col("start_date").rlike("2026-03|03/2026")
    relabeled_df = responses.withColumn(
        "coded_theme", F.when(in_march, "x").otherwise(F.col("coded_theme"))
    )
    assert get_predictions(relabeled_df.repartition(3)) == get_predictions(responses)
    assert {row[1:] for row in get_predictions(responses.where(in_march))} == {
        (None, None)
    }


@pytest.mark.parametrize("size", ["sample", "large_sample"])
def test_open_propensity_meets_auc_and_calibration_thresholds(spark, request, size):
    predictions_pdf = campaigns.open_propensity(
        spark, request.getfixturevalue(size)
    ).toPandas()
    probability = predictions_pdf["open_probability"]
    opened = predictions_pdf["opened"]
    u_statistic = (
        probability.rank()[opened].sum() - opened.sum() * (opened.sum() + 1) / 2
    )
    assert u_statistic / (opened.sum() * (~opened).sum()) >= 0.62
    assert (
        probability.between(0, 1).all()
        and abs(probability.mean() - opened.mean()) <= 0.05
    )


def test_open_propensity_has_no_leakage_from_target_month(spark, messy):
    events, campaigns_df = read_tables(spark, messy, "message_events", "campaigns")
    predictions = predict_open_propensity(events, campaigns_df, MARCH)
    assert_matches_sql(
        predictions.drop("open_probability"), campaigns_sql.RECIPIENT_OUTCOMES, messy
    )

    masked_events = events.where(
        "event_date < '2026-03-01' OR event_type <> 'open'"
    ).repartition(3)
    without_opens = predict_open_propensity(masked_events, campaigns_df, MARCH)
    assert rows(without_opens.drop("opened")) == rows(predictions.drop("opened"))
    no_history = predict_open_propensity(
        events.where("event_date >= '2026-03-01'"), campaigns_df, MARCH
    )
    assert set(rows(no_history, "open_probability")) == {(0.5,)}


def assert_optimal(result, design_matrix, example_counts, detractor_counts):
    terms, exposed_counts, coefficients, odds = map(list, zip(*result.collect()))
    assert terms == ["intercept", *TERMS] and exposed_counts == list(
        example_counts @ design_matrix
    )
    assert odds == pytest.approx([math.exp(value) for value in coefficients])
    predicted_counts = example_counts / (1 + np.exp(-design_matrix @ coefficients))
    gradient = design_matrix.T @ (predicted_counts - detractor_counts) + coefficients
    assert np.abs(gradient).max() < 1e-12 * max(example_counts.sum(), 1000)


@pytest.mark.parametrize("size", ["sample", "messy"])
def test_detractor_coefficients_minimize_regularized_loss(spark, request, size):
    source = request.getfixturevalue(size)
    values = np.array(
        connect_duckdb(source).sql(experience_sql.DETRACTOR_EXAMPLES).fetchall(), int
    )
    result = experience.detractor_drivers(spark, source)
    assert_optimal(result, values[:, :4], values[:, 0], values[:, 4])


def test_detractor_model_converges_under_perfect_separation(spark):
    grouped_counts = [
        (False, False, False, 10**9, 0),
        (True, True, False, 10**9, 10**9),
    ]
    schema = (
        ", ".join(f"{term} boolean" for term in TERMS)
        + ", examples long, detractors long"
    )
    values = np.array([(1, *row) for row in grouped_counts])
    result = detractor_odds(literal_table(spark, grouped_counts, schema))
    assert_optimal(result, values[:, :4], values[:, 4], values[:, 5])
