"""Look up configured surveys in the survey service and infer their question roles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.text import first_match
from monthwise.runtime.folders import materialize
from monthwise.runtime.sizing import broadcast_if_small
from monthwise.sources.service import (
    LISTING_ORDER,
    definition_questions,
    listing_entries,
)

# Default question IDs, used when a role cannot be inferred from the survey definition.
USUAL_EFFORT = "QID1"
USUAL_DOUBTS = "QID2"
UNKNOWN_AWARENESS = "QID_X"

# Selectors and question type that the service uses for free-text questions.
FREE_TEXT_SELECTORS = ("ESTB", "ESSAY")
FREE_TEXT_TYPE = "TE"

SUGGESTIONS = 5


def infer_question_roles(definitions: DataFrame) -> DataFrame:
    """Infer the effort, doubts and awareness question IDs for each parseable definition.

    All of a survey's questions are in a single row, so no shuffle is needed.
    """

    def is_free_text(question: Column) -> Column:
        has_text_selector = question["selector"].isin(*FREE_TEXT_SELECTORS)
        return has_text_selector | (question["question_type"] == FREE_TEXT_TYPE)

    question_ids = F.col("questions.question_id")
    fallback_effort_id = F.when(
        ~F.array_contains(question_ids, USUAL_EFFORT), F.get(question_ids, 0)
    )
    first_free_text_id = F.get(F.filter("questions", is_free_text), 0)["question_id"]
    last_question_id = F.try_element_at(question_ids, F.lit(-1))
    return definition_questions(definitions).select(
        "survey_id",
        F.size("questions").alias("questions"),
        F.coalesce(fallback_effort_id, F.lit(USUAL_EFFORT)).alias("effort_question"),
        F.coalesce(first_free_text_id, F.lit(USUAL_DOUBTS)).alias("doubts_question"),
        F.coalesce(last_question_id, F.lit(UNKNOWN_AWARENESS)).alias(
            "awareness_question"
        ),
    )


def resolve_surveys(specs: DataFrame, entries: DataFrame) -> DataFrame:
    """Resolve each configured survey to the ID of its first exact name match, or null if none."""
    configured_df = specs.select("survey", "survey_name")
    first_match_df = (
        entries.withColumnRenamed("name", "survey_name")
        .join(broadcast_if_small(configured_df), "survey_name", "left_semi")
        .groupBy("survey_name")
        .agg(F.min_by("survey_id", F.struct(*LISTING_ORDER)).alias("survey_id"))
    )
    return configured_df.join(first_match_df, "survey_name", "left")


def discover_surveys(
    specs: DataFrame,
    listing_pages: DataFrame,
    definitions: DataFrame,
    awareness_survey: str,
) -> DataFrame:
    """Return each configured survey's service ID, question roles and lookup status."""
    resolved_df = materialize(resolve_surveys(specs, listing_entries(listing_pages)))
    matched_definitions_df = definitions.join(
        broadcast_if_small(resolved_df), "survey_id", "left_semi"
    )
    status = (
        F.when(F.col("survey_id").isNull(), "not_found")
        .when(F.col("questions").isNull(), "no_definition")
        .otherwise("ok")
    )
    is_awareness_survey = F.col("survey") == awareness_survey
    return resolved_df.join(
        infer_question_roles(matched_definitions_df), "survey_id", "left"
    ).select(
        "survey",
        "survey_name",
        "survey_id",
        status.alias("status"),
        "effort_question",
        "doubts_question",
        F.when(is_awareness_survey, F.col("awareness_question")).alias(
            "awareness_question"
        ),
    )


def suggest_surveys(
    specs: DataFrame,
    listing_pages: DataFrame,
    keywords: Sequence[str],
    max_suggestions: int = SUGGESTIONS,
) -> DataFrame:
    """For each unmatched survey, suggest the first listed surveys whose names contain a keyword."""
    entries_df = materialize(listing_entries(listing_pages))
    candidates_df = (
        entries_df.filter(first_match("name", {"similar": keywords}).isNotNull())
        .orderBy(*LISTING_ORDER)
        .limit(max_suggestions)
        .agg(
            F.sort_array(F.collect_list(F.struct(*LISTING_ORDER, "survey_id", "name")))
        )
    )
    return (
        resolve_surveys(specs, entries_df)
        .filter(F.col("survey_id").isNull())
        .withColumn("shortlist", candidates_df.scalar())
        .select(
            "survey", "survey_name", F.posexplode("shortlist").alias("place", "entry")
        )
        .select(
            "survey",
            "survey_name",
            (F.col("place") + 1).alias("suggestion_no"),
            F.col("entry.survey_id").alias("suggested_id"),
            F.col("entry.name").alias("suggested_name"),
        )
    )
