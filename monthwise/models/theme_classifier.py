"""Theme classifier for new comments, trained on comments hand-labeled by analysts.

The model is naive Bayes, stored as a table of co-occurring word and theme pairs that is joined to
the comments' words. There is no limit on vocabulary size or the number of themes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.text import distinct_words, fold_text, strip_if_longer_than
from monthwise.metrics.doubts import SHORT_TEXT
from monthwise.metrics.responses import get_answer, get_valid_responses
from monthwise.operators.joins import lookup
from monthwise.period import Period
from monthwise.runtime.folders import materialize

# Sentinel token appended to every text. Its rows in the model hold the per-theme parameters.
_PRIOR_TOKEN = ""


def _explode_words(texts: DataFrame, key: str) -> DataFrame:
    return texts.select(
        key, F.explode(F.array_append("words", _PRIOR_TOKEN)).alias("word")
    )


def _deterministic_sum(value: Column | str) -> Column:
    """Sum as decimals so that the result is independent of row order."""
    return F.sum(F.round(value, 12).cast("decimal(24,12)")).cast("double")


def _fit_naive_bayes(training_df: DataFrame) -> DataFrame:
    """Compute the log-probability ``gain`` per ``word`` and ``theme``, with Laplace smoothing.

    Each theme's ``_PRIOR_TOKEN`` row holds its prior and the ``cost`` subtracted per in-vocabulary
    word of a text. One row per word is flagged ``is_first`` so that those words can be counted.
    """
    counts = materialize(
        _explode_words(training_df, "theme").groupBy("word", "theme").count()
    )
    count = F.col("count")
    is_word = F.col("word") != _PRIOR_TOKEN
    vocab_size = counts.filter(is_word).select("word").distinct().count()
    is_first = F.row_number().over(Window.partitionBy("word").orderBy("theme")) == 1
    word_weights = counts.filter(is_word).select(
        "word", "theme", F.log1p(count).alias("gain"), is_first.alias("is_first")
    )
    theme_priors = counts.groupBy("theme").agg(
        F.lit(_PRIOR_TOKEN).alias("word"),
        F.log(F.sum(F.when(~is_word, count))).alias("gain"),
        F.log(F.sum(F.when(is_word, count).otherwise(0)) + max(vocab_size, 1)).alias(
            "cost"
        ),
    )
    return word_weights.unionByName(theme_priors, allowMissingColumns=True)


def predict_themes(training_df: DataFrame, input_df: DataFrame) -> DataFrame:
    """Replace each input row's distinct ``words`` with a ``predicted_theme`` and ``confidence``.

    ``training_df`` has ``words`` and a ``theme``. Identical word lists are scored once. Ties go to
    the first theme by name, and both columns are null if ``training_df`` is empty.
    """
    input_df = materialize(
        input_df.withColumn("text_id", F.unhex(F.md5(F.array_join("words", " "))))
    )
    distinct_texts = input_df.select("text_id", "words").distinct()
    text_window = Window.partitionBy("text_id")
    score = F.col("score")
    predictions = materialize(
        lookup(
            _explode_words(distinct_texts, "text_id"),
            _fit_naive_bayes(training_df),
            ["word"],
        )
        .groupBy("text_id", "theme")
        .agg(
            _deterministic_sum("gain").alias("gain"),
            F.max("cost").alias("cost"),
            F.count_if("is_first").alias("known"),
        )
        .withColumn(
            "score", F.col("gain") - F.col("cost") * F.sum("known").over(text_window)
        )
        .withColumn("odds", F.exp(score - F.max(score).over(text_window)))
        .groupBy("text_id")
        .agg(
            F.min(F.struct(-score, "theme"))["theme"].alias("predicted_theme"),
            (1 / _deterministic_sum("odds")).alias("confidence"),
        )
    )
    return lookup(input_df.drop("words"), predictions, ["text_id"], "left").drop(
        "text_id"
    )


def classify_comments(
    responses: DataFrame, specs: DataFrame, period: Period
) -> DataFrame:
    """Predict a theme for each of the month's comments, training on earlier labeled comments."""
    comments = responses.filter(strip_if_longer_than("q3", SHORT_TEXT).isNotNull())
    words = distinct_words(fold_text(get_answer("q3"))).alias("words")
    training_df = (
        get_valid_responses(comments.filter(F.col("coded_theme").isNotNull()), specs)
        .filter(F.col("started_at") < period.start)
        .select(F.col("coded_theme").alias("theme"), words)
    )
    month_comments = get_valid_responses(comments, specs, period.days)
    return predict_themes(
        training_df, month_comments.select("row_seq", "survey", "coded_theme", words)
    )
