"""Queries on survey respondents' doubts and free-text comments."""

from __future__ import annotations

from collections.abc import Callable
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.text import fold_text
from monthwise.metrics import categorizer, doubts
from monthwise.metrics.categorizer import Categorizer
from monthwise.metrics.responses import cleaned_once
from monthwise.models.theme_classifier import classify_comments
from monthwise.models.theme_discovery import discover_themes, theme_shares
from monthwise.period import Period
from monthwise.plans.publishing import Reports
from monthwise.plans.report import add_card
from monthwise.plans.responses import (
    categorize_all_batches,
    categorize_mentions,
    count_themes_by_model,
    store_discovered_themes,
)
from monthwise.queries.settings import (
    MODEL_SETTING,
    REPORT_MONTH,
    THEMES,
    resolve_output_folder,
)
from monthwise.queries.surveys import survey_tables
from monthwise.runtime.sizing import repartition_for_parsing
from monthwise.sources.tables import read_table


def fold_comments(spark: SparkSession, source: str) -> DataFrame:
    """Normalize comments to lowercase ASCII so that searches ignore accents and emoji."""
    comments = read_table(spark, source, "survey_responses").filter(F.col("q3") != "")
    return comments.select("row_seq", "survey", fold_text("q3").alias("folded"))


def collect_mentions(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return the month's doubt mentions, numbered per survey in source order."""
    return doubts.get_numbered_mentions(*survey_tables(spark, source), period).drop(
        "total_mentions"
    )


def mention_sample(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return an unbiased, deterministic sample of 300 mentions per survey for manual review."""
    return doubts.sample_mentions(*survey_tables(spark, source), period)


def doubt_mention_totals(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Count mentions per survey, with a status explaining why a survey has none."""
    return doubts.doubt_mention_totals(*survey_tables(spark, source), period)


def doubt_themes(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Count all mentions by survey and keyword theme."""
    return doubts.doubt_themes(*survey_tables(spark, source), period, THEMES)


def effort_by_theme(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Break down effort ratings by doubt theme to show which themes are linked to high effort."""
    return doubts.effort_by_theme(*survey_tables(spark, source), period, THEMES)


def choice_distribution(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Count how often each option of a multiple-choice doubts question was selected."""
    return doubts.choice_distribution(*survey_tables(spark, source), period)


def theme_prompt_batches(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Format each survey's first 300 mentions as a list to send to a categorizer."""
    return categorizer.format_prompt_batches(
        doubts.explode_mentions(*survey_tables(spark, source), period)
    )


def summarize_themes(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    output: str | None = None,
    categorize: Categorizer | None = None,
) -> DataFrame:
    """Categorize each survey's first 300 mentions and return the resulting themes.

    ``categorize`` defaults to keyword rules in place of a language model.
    """
    themes = categorize_mentions(
        doubts.explode_mentions(*survey_tables(spark, source), period),
        categorize or categorizer.make_keyword_categorizer(THEMES),
        resolve_output_folder(spark, output, "theme-replies"),
    )
    return themes.filter(F.col("status") == "ok").drop("status")


def doubt_themes_by_model(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    output: str | None = None,
    complete: Callable[[str], str] | None = None,
) -> DataFrame:
    """Group all of each survey's mentions into five to eight themes using a hosted language model.

    ``complete`` sends a prompt to the model; it can also be specified by name in the session
    config ``spark.monthwise.themeModel``. Without a model, the query falls back to unsupervised
    theme discovery and sets the status to ``no_model``.
    """
    callable_name = spark.conf.get(MODEL_SETTING, None)
    mentions = doubts.explode_mentions(*survey_tables(spark, source), period)
    if complete or callable_name:
        folder = resolve_output_folder(spark, output, "theme-replies")
        return count_themes_by_model(
            mentions, complete or resolve_name(callable_name), folder
        )
    discovered_themes = theme_shares(discover_themes(mentions.drop("source")))
    themes = discovered_themes.withColumnsRenamed(
        {"theme_no": "element_no", "theme_name": "theme"}
    )
    return themes.withColumn("status", F.lit("no_model"))


def model_themes_card(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    output: str | None = None,
    categorize: Categorizer | None = None,
) -> DataFrame:
    """Categorize all mentions and add the resulting themes card to the month's report.

    Batches, replies and validation results are stored under ``theme_batches`` alongside the
    reports. ``categorize`` defaults to keyword rules in place of a language model.
    """
    report_store = Reports(spark, resolve_output_folder(spark, output, "reports"))
    responses, specs = survey_tables(spark, source)
    card = categorize_all_batches(
        cleaned_once(responses, period.days),
        specs,
        period,
        categorize or categorizer.make_keyword_categorizer(THEMES),
        (report_store.root / "theme_batches" / period.key).path,
    )
    sorted_card = card.orderBy("survey", "status", F.desc("responses"), "theme")
    return add_card(report_store, period, "product", "model_themes_card", sorted_card)


def theme_discovery(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Assign each mention a theme using unsupervised discovery, and store the theme shares."""
    mentions = collect_mentions(spark, source, period).drop("source")
    return store_discovered_themes(
        mentions, resolve_output_folder(spark, output, "discovered-themes")
    )


def theme_classifier(
    spark: SparkSession, source: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Classify the month's comments by theme, training on earlier manually labeled comments."""
    return classify_comments(*survey_tables(spark, source), period)


def _read_replies(spark: SparkSession, source: str) -> DataFrame:
    return repartition_for_parsing(
        read_table(spark, source, "theme_replies"), "reply_id"
    )


def parse_theme_replies(spark: SparkSession, source: str) -> DataFrame:
    """Parse stored model replies into theme rows, flagging malformed replies."""
    return categorizer.parse_replies(_read_replies(spark, source), "reply_id", "survey")


def theme_reply_audit(spark: SparkSession, source: str) -> DataFrame:
    """Validate each stored model reply against the prompt's requirements."""
    return categorizer.audit_replies(_read_replies(spark, source))
