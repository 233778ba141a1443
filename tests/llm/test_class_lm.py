"""Test the class bigram model against a Python reference and a grammar with known classes."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from monthwise.llm import queries, word_profiles
from monthwise.llm.class_lm import (
    fit_class_model,
    score_texts,
    transition_probabilities,
)
from monthwise.llm.word_classes import log_likelihood, compute_move_gains
from tests.llm.corpus import (
    TextGenerator,
    connect_database,
    documents,
    lower,
    edge_case_documents,
    words,
)
from tests.support import rows


def tokenize(text):
    return [*words(lower(text)), ""]


def expected_unigram_stats(text, counts, total):
    token_counts = [counts[token] for token in tokenize(text)]
    score = sum(
        math.log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
    )
    return (
        len(token_counts),
        sum(count > 0 for count in token_counts),
        total,
        pytest.approx(score, rel=1e-11),
    )


def test_move_gain_equals_log_likelihood_delta():
    rng = np.random.default_rng(3)
    token_ids = rng.integers(9, size=500)
    classes = rng.integers(4, size=9)

    def count_bigrams(word_class):
        token_classes = np.append(word_class, classes[1:])[token_ids]
        counts = np.zeros((5, 5))
        np.add.at(counts, (np.roll(token_classes, 1), token_classes), 1)
        return counts

    isolated_counts = count_bigrams(4)
    counts = np.concatenate(
        [isolated_counts[4, :4], isolated_counts[:4, 4], [isolated_counts[4, 4]]]
    )
    likelihoods = np.array(
        [log_likelihood(count_bigrams(target)) for target in range(4)]
    )
    for old in range(4):
        profile = word_profiles.Profiles.of(np.append(np.arange(8), 8 + old), counts, 4)
        assert compute_move_gains(count_bigrams(old)[:4, :4], profile)[
            0
        ] == pytest.approx(likelihoods - likelihoods[old])


def test_exchange_clustering_recovers_grammar_word_classes(spark):
    rng = random.Random(4)
    word_groups = [
        [f"{prefix}{n}" for n in range(12)] for prefix in ("the", "red", "cat", "ran")
    ]
    texts = [
        " ".join(rng.choice(group) for group in word_groups * 5) for _ in range(400)
    ]
    model = fit_class_model(documents(spark, enumerate(texts[:300])), n_classes=8)
    classes = [
        set(model.classes[model.lexicon.look_up(pa.array(group))[1]])
        for group in word_groups
    ]
    assert sum(map(len, classes)) == len(set.union(*classes))
    held_out = score_texts(documents(spark, enumerate(texts[300:])), model).toPandas()
    assert (
        held_out["perplexity"].max() < 17
        and (held_out["score"] > held_out["base_score"]).all()
    )


def test_exchange_clustering_runs_until_convergence(spark):
    rng = random.Random(5)
    texts = [
        " ".join(f"p{pos}w{rng.randrange(2 + pos)}" for pos in range(40))
        for _ in range(300)
    ]
    model = fit_class_model(documents(spark, enumerate(texts)), n_classes=16)
    class_by_word = dict(rows(model.vocabulary, "word", "word_class"))
    vocab, token_ids = np.unique(
        [t for text in texts for t in tokenize(text)], return_inverse=True
    )
    classes = np.array([class_by_word[word] for word in vocab])[token_ids]

    def mean_log_likelihood(token_classes):
        bigram_counts = np.bincount(
            np.roll(token_classes, 1) * 16 + token_classes, minlength=256
        )
        return log_likelihood(bigram_counts.reshape(16, 16)) / len(token_ids)

    best_likelihoods = [
        max(
            mean_log_likelihood(np.where(token_ids == word_id, target, classes))
            for target in range(16)
        )
        for word_id in range(len(vocab))
    ]
    remaining_gain = sum(best_likelihoods) - len(
        best_likelihoods
    ) * mean_log_likelihood(classes)
    assert remaining_gain < 0.005


def test_rare_words_with_same_suffix_are_clustered_by_context(spark):
    templates = ("the {} runs", "we {} it")
    rare_words = [f"w{n}ing" for n in range(20_000)]
    correct, swapped = (
        [templates[(n + offset) % 2].format(w) for n, w in enumerate(rare_words)]
        for offset in (0, 1)
    )

    def create_df(texts):
        return spark.createDataFrame(
            pa.table({"doc_id": range(len(texts)), "text": texts})
        )

    model = fit_class_model(create_df(correct), n_classes=8)
    scores = np.array(
        rows(score_texts(create_df(correct + swapped), model), "doc_id", "score")
    )[:, 1]
    assert (scores[: len(rare_words)] > scores[len(rare_words) :] + 1).sum() == len(
        rare_words
    )


@pytest.mark.parametrize("large", [False, True])
def test_edge_case_scores_match_reference(spark, request, monkeypatch, large):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(word_profiles, "_PAGE_BITS", 10)
        monkeypatch.setattr(word_profiles, "_STRIPE_TOKENS", 400)
    generator = TextGenerator()
    train_data = edge_case_documents() + [(n, generator.text(n)) for n in range(60)]
    data = [*train_data, (99, "Never SEEN wörds " + generator.text(9))]
    options = {"n_classes": 5, "exchange_steps": 2, "broadcast_words": 50}
    model = fit_class_model(documents(spark, train_data), **options)

    counts = Counter(token for _, text in train_data for token in tokenize(text))
    vocab = sorted({token for _, text in data for token in tokenize(text)})
    class_by_word = dict(
        zip(vocab, model.classes[model.lexicon.look_up(pa.array(vocab))[1]])
    )
    class_by_word |= dict(rows(model.vocabulary, "word", "word_class"))
    transitions = np.zeros((5, 5))
    class_totals = np.full(5, 0.5)
    for _, text in train_data:
        for prev_token, token in pairwise(["", *tokenize(text)]):
            transitions[class_by_word[prev_token], class_by_word[token]] += 1
    for token, count in counts.items():
        class_totals[class_by_word[token]] += count + 0.5
    transition_probs = transition_probabilities(transitions, 0.2)
    assert (model.transitions == transitions).all() and transition_probs.sum(
        axis=1
    ) == pytest.approx(1)

    def bigram_probability(prev_token, token):
        emission = (counts[token] + 0.5) / class_totals[class_by_word[token]]
        return (
            transition_probs[class_by_word[prev_token], class_by_word[token]] * emission
        )

    actual = rows(
        score_texts(documents(spark, data), model, smoothing=0.5).drop("perplexity")
    )
    for doc_id, text in data:
        score = sum(
            math.log10(bigram_probability(*pair))
            for pair in pairwise(["", *tokenize(text)])
        )
        actual.remove(
            (
                doc_id,
                *expected_unigram_stats(text, counts, counts.total()),
                pytest.approx(score),
            )
        )
    assert not actual


def test_word_classes_are_independent_of_page_count(spark, request, monkeypatch):
    generator = TextGenerator()
    docs_df = documents(spark, [(n, generator.text(100)) for n in range(50)])
    single_page_vocab = rows(
        fit_class_model(docs_df, n_classes=6, exchange_steps=3).vocabulary
    )
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(word_profiles, "_PAGE_BITS", 9)
    assert (
        rows(fit_class_model(docs_df, n_classes=6, exchange_steps=3).vocabulary)
        == single_page_vocab
    )


def test_handles_empty_input(spark):
    model = fit_class_model(documents(spark, []), exchange_steps=1)
    assert score_texts(documents(spark, []), model).count() == 0
    (actual,) = rows(score_texts(documents(spark, [(1, "a b")]), model))
    assert actual[:5] == (1, 3, 0, 0, 0.0) and -math.inf < actual[5] < 0


def test_query_trains_on_six_folds_and_beats_unigram_baseline_on_holdout(spark, sample):
    data = (
        connect_database(sample)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in data}
    counts = Counter(
        token for n, text in data if not held_out[n] for token in tokenize(text)
    )
    actual = rows(queries.language_model_scores(spark, sample))
    total = counts.total()
    expected = [
        (n, held_out[n], *expected_unigram_stats(text, counts, total))
        for n, text in data
    ]
    assert [row[:6] for row in actual] == expected
    assert sum(row[6] - row[5] for row in actual if row[1]) > 0
