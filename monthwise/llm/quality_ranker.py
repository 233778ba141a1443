"""Document quality ranking learned from pairwise preferences.

In the Bradley-Terry model (1952), the probability that one text is preferred to another is the
logistic function of the difference between their *strengths*. Strength is linear in a text's
features, so fitting is a logistic regression on feature differences. Strengths only rank the texts;
the filtering threshold is a quantile of the strengths across the whole corpus.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.batches import list_array, iter_text_chunks
from monthwise.llm.text_features import N_FEATURES, extract_text_features
from monthwise.operators.joins import lookup
from monthwise.operators.ordering import with_running_totals, with_rank
from monthwise.operators.presentation import union_tables
from monthwise.runtime.folders import Location, Workspace, materialize
from monthwise.runtime.sizing import broadcast_if_small

# The minimum score at which a text is kept.
PASS_THRESHOLD = 0.7

# Strengths are rounded to bound their cardinality regardless of corpus size.
_DECIMALS = 3

_TEXTS_PER_BATCH = 2048


def _iter_feature_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    yield np.zeros((0, N_FEATURES), np.float32)
    for chunk in iter_text_chunks([pa.record_batch({"text": texts})]):
        for start in range(0, len(chunk), _TEXTS_PER_BATCH):
            yield extract_text_features(chunk["text"].slice(start, _TEXTS_PER_BATCH))


def _feature_lists(texts: pa.Array) -> pa.Array:
    values = np.concatenate(list(_iter_feature_blocks(texts))).ravel()
    return list_array(np.full(len(texts), N_FEATURES), values)


def _predict_strengths(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    strengths = np.concatenate(
        [block @ weights for block in _iter_feature_blocks(texts)]
    )
    return pa.array(strengths.round(_DECIMALS))


@dataclass(frozen=True)
class Ranker:
    """A fitted ranking model with one weight per text feature."""

    weights: np.ndarray

    def strength(self, text: Column | str) -> Column:
        """Predict the strength of a full text, independently of other rows. Null is treated as empty."""
        return F.arrow_udf(
            lambda texts: _predict_strengths(texts, self.weights), "double"
        )(text)


def save_ranker(spark: SparkSession, ranker: Ranker, path: str) -> None:
    """Write the model to a new JSON file on any file system that Spark can access."""
    Location(spark, path).create_text(json.dumps({"weights": ranker.weights.tolist()}))


def load_ranker(spark: SparkSession, path: str) -> Ranker:
    """Load a saved model, which reproduces the original model's strengths exactly."""
    weights = np.array(json.loads(Location(spark, path).read_text())["weights"])
    if len(weights) != N_FEATURES:
        raise ValueError(
            f"{path} was fitted on {len(weights)} features, not {N_FEATURES}"
        )
    return Ranker(weights)


def _get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``good`` for documents whose 0/1 labels all agree."""
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("worst"), F.max("quality").alias("best"))
        .filter(F.col("worst") == F.col("best"))
        .select("doc_id", (F.col("best") == 1).alias("good"))
    )


def build_preference_pairs(
    labels: DataFrame, max_per_label: int = 10_000, pairs_per_doc: int = 2
) -> DataFrame:
    """Build pairs of a ``winner`` with ``quality`` 1 and a ``loser`` with ``quality`` 0.

    At most ``max_per_label`` documents per label are sampled by id hash. Each majority-class
    document is paired with ``pairs_per_doc`` minority-class documents, so the pair count grows
    linearly rather than quadratically. Null ids, other labels and documents with conflicting labels
    are excluded, and duplicate rows count once. Returns no pairs unless both labels are present.
    """
    ranked = with_rank(
        _get_consistent_labels(labels), ["good"], [F.xxhash64("doc_id"), "doc_id"]
    )
    sampled = ranked.filter(F.col("rank_no") <= max_per_label)
    sampled = materialize(sampled.withColumn("seat", F.col("rank_no") - 1))
    class_sizes = {True: 1, False: 1} | dict(sampled.groupBy("good").count().collect())
    majority_label = max(class_sizes, key=class_sizes.get)
    id_cols = {True: "winner", False: "loser"}

    def select_class(is_good: bool) -> DataFrame:
        return sampled.filter(F.col("good") == is_good).withColumnRenamed(
            "doc_id", id_cols[is_good]
        )

    join_keys = [
        (F.col("seat") + offset) % class_sizes[not majority_label]
        for offset in range(pairs_per_doc)
    ]
    majority_rows = select_class(majority_label).select(
        id_cols[majority_label], F.explode(F.array(*join_keys)).alias("seat")
    )
    return majority_rows.join(select_class(not majority_label), "seat").select(
        "winner", "loser"
    )


def _compute_feature_diffs(
    docs: DataFrame, preferences: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each distinct pair's count as ``weight`` and its winner-minus-loser features as ``lead``."""
    pairs = workspace.store(
        preferences.groupBy("winner", "loser").agg(F.count("*").alias("weight"))
    )
    paired_ids = pairs.select(
        F.explode(F.array("winner", "loser")).alias("doc_id")
    ).distinct()
    features = workspace.store(
        docs.select("doc_id", "text")
        .join(broadcast_if_small(paired_ids), "doc_id", "left_semi")
        .select(
            "doc_id",
            F.arrow_udf(_feature_lists, "array<float>")("text").alias("features"),
        )
        .groupBy("doc_id")
        .agg(F.min("features"))
    )
    for side in ("winner", "loser"):
        pairs = lookup(pairs, features.toDF(side, f"of_{side}"), [side])
    feature_diff = F.zip_with(
        "of_winner", "of_loser", lambda winner, loser: winner - loser
    )
    return workspace.store(pairs.select("weight", feature_diff.alias("lead")))


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, penalty: float = 1e-4
) -> Ranker:
    """Fit a ranker to ``winner``/``loser`` preference pairs.

    Minimises the mean logistic loss plus ``penalty`` / 2 times the squared L2 norm of the weights.
    Pairs are weighted by frequency, and those with a null or unknown id are dropped. If an id has
    several texts, the one whose features sort first is used. Other columns are ignored. With no
    pairs, all weights are zero, so all texts have the same strength.
    """
    with Workspace() as workspace:
        feature_diffs = _compute_feature_diffs(docs, preferences, workspace)
        if feature_diffs.isEmpty():
            return Ranker(np.zeros(N_FEATURES))
        # Mirror each pair as a negative example, because the regression needs both classes.
        negatives = feature_diffs.withColumns(
            {"lead": F.transform("lead", lambda x: -x), "label": F.lit(0.0)}
        )
        examples = feature_diffs.withColumn("label", F.lit(1.0)).unionByName(negatives)
        regression = LogisticRegression(
            regParam=penalty,
            fitIntercept=False,
            standardization=False,
            weightCol="weight",
        )
        model = regression.fit(examples.withColumn("features", array_to_vector("lead")))
    return Ranker(model.coefficients.toArray())


def _evaluate_thresholds(scored_docs: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Return each ``strength``, the ``share`` of rows below it, and its ``mistakes`` as a threshold."""
    count_dfs = [
        scored_docs.select(
            "strength", F.lit(1).alias("rows"), F.lit(0).alias("net_good")
        )
    ]
    if labels is not None:
        signed_label = F.when(F.col("good"), 1).otherwise(-1).alias("net_good")
        count_dfs.append(
            lookup(scored_docs, _get_consistent_labels(labels), ["doc_id"]).select(
                "strength", signed_label
            )
        )
    sum_cols = ["rows", "net_good"]
    histogram = (
        union_tables(count_dfs)
        .groupBy("strength")
        .agg(*[F.sum(c).alias(c) for c in sum_cols])
    )
    running_totals = with_running_totals(
        materialize(histogram), [], ["strength"], sum_cols
    )
    # Misclassifications, up to a constant: good rows below the threshold plus bad rows at or above it.
    errors = F.col("net_good_before").alias("mistakes")
    fraction_below = (F.col("rows_before") / F.col("rows_total")).alias("share")
    return running_totals.select("strength", fraction_below, errors)


def find_strength_threshold(
    scored_docs: DataFrame,
    drop_share: float | None = None,
    labels: DataFrame | None = None,
) -> float:
    """Return the highest ``strength`` with at most ``drop_share`` of all rows below it.

    Rows tied with the threshold are not below it, so the top-scoring rows always pass. If ``labels``
    is given instead, ``drop_share`` is the midpoint of the shares that misclassify the fewest labels,
    or 0 if none improves on dropping nothing. Returns 0 for empty input.
    """
    if (drop_share is None) == (labels is None):
        raise ValueError("give either the share to drop, or labels to choose it by")
    thresholds = _evaluate_thresholds(scored_docs.select("doc_id", "strength"), labels)
    if drop_share is None:
        shares_by_errors = thresholds.groupBy("mistakes").agg(
            F.min("share"), F.max("share")
        )
        _, min_share, max_share = shares_by_errors.orderBy("mistakes").first() or (
            0,
            0.0,
            0.0,
        )
        drop_share = (min_share + max_share) / 2 if min_share else 0.0
    elif not 0 <= drop_share <= 1:
        raise ValueError(f"the share to drop is between 0 and 1, not {drop_share}")
    return (
        thresholds.filter(F.col("share") <= drop_share)
        .agg(F.max("strength"))
        .first()[0]
        or 0.0
    )


def score_documents(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Materialize ``doc_id`` and ``strength`` for every input row, reading each text once, in full.

    Rows with a null or duplicate id are each scored. Other columns are ignored.
    """
    return materialize(docs.select("doc_id", ranker.strength("text").alias("strength")))


def pass_score(strength: Column, threshold: float) -> Column:
    """Convert a strength to the probability of being preferred to a text somewhat below ``threshold``.

    The score is at least ``PASS_THRESHOLD`` if and only if the strength is at least ``threshold``.
    """
    logit = (
        strength
        - (threshold - 10**-_DECIMALS / 2)
        + math.log(PASS_THRESHOLD / (1 - PASS_THRESHOLD))
    )
    return 1 / (1 + F.exp(-logit))


def drop_lowest_scoring(
    docs: DataFrame, ranker: Ranker, drop_share: float
) -> DataFrame:
    """Drop the lowest-scoring ``drop_share`` of rows, leaving the rest unchanged. No text is shuffled.

    Identical texts are kept or dropped together, so ties at the threshold reduce the number of rows
    dropped. Empty input produces empty output.
    """
    threshold = find_strength_threshold(score_documents(docs, ranker), drop_share)
    return docs.filter(ranker.strength("text") >= threshold)
