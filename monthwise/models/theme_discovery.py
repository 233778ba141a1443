"""Unsupervised theme discovery from the text of each survey's doubts.

Runs k-means on the embeddings of all distinct texts, weighted by frequency, for all surveys at
once. Each survey's centroids are stored in one row of a table that is joined to its texts.
Iteration continues until the cluster assignments stop changing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.columns import let
from monthwise.functions.numbers import percent
from monthwise.functions.text import distinct_words, fold_text
from monthwise.metrics.categorizer import MOST_THEMES
from monthwise.models.text_vectors import (
    VECTOR_SCALE,
    mean_vector,
    squared_distance,
    embed_texts,
)
from monthwise.operators.joins import block_join, lookup
from monthwise.operators.ordering import get_top_n_rows
from monthwise.runtime.folders import Workspace, materialize

_WORDS_PER_THEME_NAME = 3

# Placeholder token for texts that contain no words.
_EMPTY_TOKEN = ""


def _centroid_distances() -> Column:
    return F.transform(
        "centres", lambda centroid: squared_distance(F.col("vector"), centroid)
    )


def _init_centroids(
    points: DataFrame, num_themes: int, seed: int, workspace: Workspace
) -> DataFrame:
    """Pick each survey's initial ``anchors`` (text IDs) and ``centres``, k-means++ style.

    Sampling favors texts that are far from the centroids already chosen.
    """
    text_id, centroids = F.col("text_id"), None
    for i in range(num_themes):
        if centroids is None:
            candidates = points.withColumns(
                {
                    "anchors": F.array_repeat(text_id, 0),
                    "centres": F.array_repeat("vector", 0),
                }
            )
        else:
            candidates = lookup(points, centroids, ["survey"])
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit([seed, i]), text_id), 11) + 1
        ) / 2**53
        distance = F.greatest(
            F.array_min(_centroid_distances()) / VECTOR_SCALE**2, F.lit(1e-6)
        )
        # Use a high power of the distance so the edge of a large cluster gets no second centroid.
        sampling_key = -F.log(uniform) / F.col("mentions") / distance**4
        is_anchor = F.array_contains("anchors", text_id)
        updated_arrays = [
            F.when(is_anchor, F.col(name))
            .otherwise(F.array_append(name, F.col(item)))
            .alias(name)
            for name, item in (("anchors", "text_id"), ("centres", "vector"))
        ]
        best = F.min_by(
            F.struct(*updated_arrays), F.struct(is_anchor, sampling_key, text_id)
        ).alias("best")
        centroids = workspace.store(
            candidates.groupBy("survey").agg(best).select("survey", "best.*")
        )
    return centroids


def _assign_clusters(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each point to the nearest ``theme``. Anchors are pinned to prevent empty clusters."""
    anchor_pos = F.array_position("anchors", F.col("text_id"))
    nearest = let(
        _centroid_distances(), lambda dists: F.array_position(dists, F.array_min(dists))
    )
    return lookup(points, centroids, ["survey"]).select(
        *points.columns,
        F.when(anchor_pos > 0, anchor_pos).otherwise(nearest).alias("theme"),
        F.when(anchor_pos > 0, F.col("text_id")).alias("anchor"),
    )


def _run_kmeans(
    points: DataFrame, centroids: DataFrame, workspace: Workspace
) -> DataFrame:
    """Run k-means until an assignment repeats, then return the points with their themes."""
    seen_checksums = set()
    while True:
        sorted_clusters = F.sort_array(
            F.collect_list(F.struct("theme", "anchor", "vector"))
        )
        previous_centroids = centroids
        centroids = workspace.store(
            _assign_clusters(points, centroids)
            .groupBy("survey", "theme")
            .agg(
                mean_vector("mentions"),
                F.max("anchor").alias("anchor"),
                F.bit_xor(F.xxhash64("survey", "text_id", "theme")).alias("checksum"),
            )
            .groupBy("survey")
            .agg(
                sorted_clusters["anchor"].alias("anchors"),
                sorted_clusters["vector"].alias("centres"),
                F.bit_xor("checksum").alias("checksum"),
            )
        )
        workspace.release(previous_centroids)
        checksum = centroids.agg(F.bit_xor("checksum")).first()[0]
        if checksum in seen_checksums:
            return _assign_clusters(points, centroids).select(
                "survey", "text_id", "mentions", "theme"
            )
        seen_checksums.add(checksum)


def _label_clusters(
    assignments: DataFrame, text_words: DataFrame, workspace: Workspace
) -> DataFrame:
    """Number the themes by descending size and name each after its most over-represented words."""
    survey_window = Window.partitionBy("survey")
    theme_keys = ["survey", "theme"]
    sizes = workspace.store(
        assignments.groupBy(*theme_keys)
        .agg(F.sum("mentions").alias("size"))
        .select(
            *theme_keys,
            (F.col("size") / F.sum("size").over(survey_window)).alias("share"),
            F.row_number()
            .over(survey_window.orderBy(F.desc("size"), "theme"))
            .alias("theme_no"),
        )
    )
    word_counts = workspace.store(
        text_words.filter(F.col("word") != _EMPTY_TOKEN)
        .join(assignments.drop("mentions").hint("merge"), ["survey", "text_id"])
        .groupBy(*theme_keys, "word")
        .agg(F.sum("mentions").alias("here"))
        .withColumn(
            "anywhere", F.sum("here").over(Window.partitionBy("survey", "word"))
        )
    )
    excess = F.col("here") - F.col("share") * F.col("anywhere")
    top_words = F.sort_array(F.collect_list(F.struct("row_no", "word")))["word"]
    names = (
        get_top_n_rows(
            lookup(word_counts, sizes, theme_keys),
            theme_keys,
            [-excess, "word"],
            _WORDS_PER_THEME_NAME,
            "word",
        )
        .groupBy(*theme_keys)
        .agg(F.array_join(top_words, ", ").alias("name"))
    )
    is_first_use = (
        F.row_number().over(Window.partitionBy("survey", "name").orderBy("theme_no"))
        == 1
    )
    fallback_name = F.concat_ws(" ", F.coalesce("name", F.lit("theme")), "theme_no")
    theme_name = F.coalesce(F.when(is_first_use, F.col("name")), fallback_name).alias(
        "theme_name"
    )
    return workspace.store(
        sizes.join(names, theme_keys, "left").select(
            *theme_keys, "theme_no", theme_name
        )
    )


def discover_themes(
    mentions: DataFrame, num_themes: int = MOST_THEMES, seed: int = 1
) -> DataFrame:
    """Cluster mentions per survey, replacing ``mention`` with ``theme_no`` and ``theme_name``.

    Each survey gets ``num_themes`` themes, numbered by descending size, or one per distinct
    normalized text if it has fewer. Identical normalized texts share a theme, and the result is
    deterministic for the same rows and seed.
    """
    if num_themes < 1:
        raise ValueError("themes must be at least 1")
    passthrough_cols = [name for name in mentions.columns if name != "mention"]
    with Workspace() as workspace:
        normalized = mentions.select(
            *passthrough_cols, fold_text("mention").alias("text")
        )
        id_cols = {
            "text_id": F.xxhash64("text"),
            "_row": F.monotonically_increasing_id(),
        }
        normalized = workspace.store(normalized.withColumns(id_cols))
        text_words = workspace.store(
            normalized.groupBy("survey", "text_id")
            .agg(F.min("text").alias("text"), F.count("*").alias("mentions"))
            .withColumn("word", F.explode_outer(distinct_words("text")))
            .drop("text")
            .fillna({"word": _EMPTY_TOKEN})
        )
        points = embed_texts(text_words, seed, workspace)
        assignments = workspace.store(
            _run_kmeans(
                points, _init_centroids(points, num_themes, seed, workspace), workspace
            )
        )
        labels = lookup(
            assignments,
            _label_clusters(assignments, text_words, workspace),
            ["survey", "theme"],
        )
        labels = workspace.store(labels.drop("mentions", "theme"))
        labeled_mentions = block_join(
            normalized.drop("text"), labels, ["text_id", "survey"], "_row"
        )
        return materialize(
            labeled_mentions.select(*passthrough_cols, "theme_no", "theme_name")
        )


def theme_shares(labeled_mentions: DataFrame) -> DataFrame:
    """Return each discovered theme's mention count and its percentage of the survey total."""
    survey_total = F.sum("responses").over(Window.partitionBy("survey"))
    return (
        labeled_mentions.groupBy("survey", "theme_no", "theme_name")
        .agg(F.count("*").alias("responses"))
        .withColumn("pct_total", percent("responses", survey_total, half_even=True))
    )
