"""Low-dimensional text embeddings in which texts with co-occurring words are close together.

Each word is initialized with a random vector. A text's vector is the mean of its word vectors, and
each word's vector is then updated to the mean of its text vectors. After a few rounds of this power
iteration, the vectors mostly capture what the texts of a theme have in common. The computation uses
joins and aggregations over every word of every text, without sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.columns import let
from monthwise.operators.joins import block_join, lookup
from monthwise.runtime.folders import Workspace

DIMENSIONS = 24
_NUM_ITERATIONS = 5

# Coordinates are rounded to integers at this scale, so their sums are independent of row order.
VECTOR_SCALE = float(1 << 20)


def mean_vector(weight_col: str = "1") -> Column:
    """Return an aggregate expression for the mean of ``vector``, weighted by ``weight_col``."""
    means = [
        f"rint(sum(vector[{i}] * {weight_col}) / sum({weight_col}))"
        for i in range(DIMENSIONS)
    ]
    return F.expr(f"array({', '.join(means)})").alias("vector")


def squared_distance(a: Column, b: Column) -> Column:
    squared_diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_direction(vector: Column, origin: Column) -> Column:
    def rescale(norm: Column) -> Column:
        return F.zip_with(
            vector, origin, lambda x, y: F.rint((x - y) * VECTOR_SCALE / norm)
        )

    return let(
        F.greatest(F.sqrt(squared_distance(vector, origin)), F.lit(1.0)), rescale
    )


def embed_texts(text_words: DataFrame, seed: int, workspace: Workspace) -> DataFrame:
    """Embed each text as a ``vector`` centered on its survey mean, with norm ``VECTOR_SCALE`` or 0.

    ``text_words`` has a row per ``survey``, ``text_id`` and ``word``, with the text's ``mentions``.
    """
    text_keys = ("survey", "text_id", "mentions")

    def to_sign_vector(bits: Column) -> Column:
        positions = F.sequence(F.lit(0), F.lit(DIMENSIONS - 1))
        return F.transform(
            positions, lambda pos: (2 * F.getbit(bits, pos) - 1) * VECTOR_SCALE
        )

    random_vector = let(F.xxhash64(F.lit(seed), "word"), to_sign_vector)
    text_vectors = (
        text_words.withColumn("vector", random_vector)
        .groupBy(*text_keys)
        .agg(mean_vector())
    )
    for _ in range(_NUM_ITERATIONS):
        # Force a sort-merge join, as both sides grow with the number of texts. ``text_words`` takes
        # only a few bytes per row on disk, so without the hint Spark would underestimate its size
        # and broadcast it through the driver on every iteration.
        with_text_vectors = text_words.join(text_vectors.hint("merge"), list(text_keys))
        word_vectors = with_text_vectors.groupBy("survey", "word").agg(
            mean_vector("mentions")
        )
        with_word_vectors = block_join(
            text_words, workspace.store(word_vectors), ["word", "survey"], "text_id"
        )
        text_vectors = with_word_vectors.groupBy(*text_keys).agg(mean_vector())
    text_vectors = workspace.store(text_vectors)
    survey_means = (
        text_vectors.groupBy("survey")
        .agg(mean_vector("mentions"))
        .toDF("survey", "origin")
    )
    return workspace.store(
        lookup(text_vectors, workspace.store(survey_means), ["survey"]).select(
            *text_keys,
            _normalize_direction(F.col("vector"), F.col("origin")).alias("vector"),
        )
    )
