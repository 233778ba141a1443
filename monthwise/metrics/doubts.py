"""Extract the doubts that respondents raise and classify them into themes by keyword.

A *mention* is a single doubt: a free-text answer, a selected choice, or an "other" write-in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.numbers import percent
from monthwise.functions.scores import CLASSIFIED_COUNTS, effort_class, effort_counts
from monthwise.functions.text import first_folded_match, strip_text
from monthwise.metrics.responses import (
    DISPLAY_ORDER,
    Responses,
    is_configured,
    get_valid_responses,
)
from monthwise.operators.ordering import (
    with_running_totals,
    get_top_n_rows,
    with_row_numbers,
)
from monthwise.period import Period

Themes = Mapping[str, Sequence[str]]

DOUBT_ROLES = ("doubts", "other")
OTHER_THEME = "other"

# A mention must exceed this length in code points, for free text and selected choices respectively.
SHORT_TEXT, SHORT_CHOICE = 5, 3

# Maximum number of a survey's mentions in one batch for manual review or a categorizer.
BATCH_SIZE = 300


def _extract_mentions(texts: Column, source: str, length_threshold: int) -> Column:
    def to_mention_struct(text: Column) -> Column:
        return F.struct(
            F.lit(source).alias("source"), strip_text(text).alias("mention")
        )

    return F.filter(
        F.transform(texts, to_mention_struct),
        lambda x: F.length(x["mention"]) > length_threshold,
    )


def _is_choice_question() -> Column:
    return F.col("doubts_type") != "text"


def _extract_selected_choices() -> Column:
    choices = F.split(F.coalesce("doubts_answer", F.lit("")), ",")
    return _extract_mentions(choices, "choice", SHORT_CHOICE)


def build_mention_array() -> Column:
    """Build an ordered array of ``source`` and ``mention`` structs for a valid response."""
    other_mentions = _extract_mentions(F.array("other_answer"), "other", SHORT_TEXT)
    return F.when(
        F.col("has_doubts") & _is_choice_question(),
        F.concat(_extract_selected_choices(), other_mentions),
    ).otherwise(_extract_mentions(F.array("doubts_answer"), "text", SHORT_TEXT))


def mention_order() -> list[Column]:
    """Return the sort keys for a survey's mentions: source order, with "other" write-ins last."""
    return [F.col("source") == "other", F.col("row_seq"), F.col("place")]


def row_locality_key() -> Column:
    """Return a bucket key shared by responses that are stored close together."""
    return F.shiftright("row_seq", 16)


def explode_mentions(
    responses: Responses, specs: DataFrame, period: Period
) -> DataFrame:
    """Return one row per mention in the period, without a shuffle.

    ``place`` is the mention's position within its response.
    """
    return (
        get_valid_responses(responses, specs, period.days, DOUBT_ROLES)
        .select(
            "survey",
            "row_seq",
            F.posexplode(build_mention_array()).alias("place", "found"),
        )
        .select("survey", "row_seq", "place", "found.*")
    )


def get_numbered_mentions(
    responses: Responses, specs: DataFrame, period: Period
) -> DataFrame:
    """Return the period's mentions, numbered per survey in source order, with the survey total."""
    is_other = mention_order()[0]
    mentions_df = explode_mentions(responses, specs, period)
    return with_row_numbers(
        mentions_df, ["survey"], "row_seq", "place", section=is_other
    ).select(
        "survey",
        F.col("row_no").alias("mention_no"),
        "row_seq",
        "source",
        "mention",
        F.col("row_count").alias("total_mentions"),
    )


def sample_mentions(
    responses: Responses,
    specs: DataFrame,
    period: Period,
    sample_size: int = BATCH_SIZE,
    seed: int = 1,
) -> DataFrame:
    """Sample each survey's mentions uniformly; deterministic for a given input and seed."""
    sample_hash = F.xxhash64(F.lit(seed), "survey", "mention_no")
    mentions_df = get_numbered_mentions(responses, specs, period)
    sample_df = get_top_n_rows(
        mentions_df,
        ["survey"],
        [sample_hash, "mention_no"],
        sample_size,
        row_locality_key(),
    )
    return sample_df.drop("row_no")


def match_theme(mention: Column | str, themes: Themes) -> Column:
    """Return the first theme with a keyword in the normalized mention, or ``other`` if none."""
    return F.coalesce(first_folded_match(mention, themes), F.lit(OTHER_THEME))


def _build_doubts_card(specs: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Left join mention counts to every survey and add ``responses``, ``pct_total`` and ``status``."""
    status = (
        F.when(~is_configured(), "not_configured")
        .when(F.col("total").isNull(), "no_responses")
        .when(F.col("total") == 0, "no_text")
        .otherwise("ok")
    )
    return specs.join(counts_df, "survey", "left").withColumns(
        {
            "responses": F.when(is_configured(), F.coalesce("mentions", F.lit(0))),
            "pct_total": percent("mentions", "total", half_even=True),
            "status": status,
        }
    )


def doubt_mention_totals(
    responses: Responses, specs: DataFrame, period: Period
) -> DataFrame:
    """Count mentions per survey; ``status`` gives the reason when there are none."""
    counts_df = (
        get_valid_responses(responses, specs, period.days, DOUBT_ROLES)
        .groupBy("survey")
        .agg(F.sum(F.size(build_mention_array())).alias("mentions"))
        .withColumn("total", F.col("mentions"))
    )
    card_df = _build_doubts_card(specs, counts_df).orderBy(*DISPLAY_ORDER)
    return card_df.select("survey", "display_order", "responses", "pct_total", "status")


def doubt_themes(
    responses: Responses, specs: DataFrame, period: Period, themes: Themes
) -> DataFrame:
    """Compute mention counts and shares per survey and theme.

    A survey with no mentions gets a single row whose ``status`` gives the reason.
    """
    # inline_outer keeps responses without mentions, to distinguish "no_text" from "no_responses".
    counts_df = (
        get_valid_responses(responses, specs, period.days, DOUBT_ROLES)
        .select("survey", F.inline_outer(build_mention_array()))
        .withColumn(
            "theme", F.when(F.col("source").isNotNull(), match_theme("mention", themes))
        )
        .groupBy("survey", "theme")
        .agg(F.count("theme").alias("mentions"))
        .withColumn("total", F.sum("mentions").over(Window.partitionBy("survey")))
        .filter(F.col("theme").isNotNull() | (F.col("total") == 0))
    )
    card_df = _build_doubts_card(specs, counts_df).orderBy(
        *DISPLAY_ORDER, F.desc("responses"), "theme"
    )
    return card_df.select("survey", "theme", "responses", "pct_total", "status")


def effort_by_theme(
    responses: Responses, specs: DataFrame, period: Period, themes: Themes
) -> DataFrame:
    """Aggregate effort ratings per survey and theme over the responses that mention the theme."""
    classified_count = sum(map(F.col, CLASSIFIED_COUNTS))
    return (
        get_valid_responses(responses, specs, period.days, ["effort", *DOUBT_ROLES])
        .select("survey", "row_seq", "effort_answer", F.inline(build_mention_array()))
        .select(
            "survey",
            "row_seq",
            match_theme("mention", themes).alias("theme"),
            effort_class("effort_answer").alias("effort_class"),
        )
        .distinct()
        .groupBy("survey", "theme")
        .agg(F.count("*").alias("responses"), *effort_counts("effort_class"))
        .withColumn(
            "pct_difficult", percent("difficult", classified_count, half_even=True)
        )
    )


def choice_distribution(
    responses: Responses, specs: DataFrame, period: Period
) -> DataFrame:
    """Count selections per choice, with its share of all selections and of responses with any."""
    valid_df = get_valid_responses(
        responses, specs.filter(_is_choice_question()), period.days, ["doubts"]
    )
    # Count distinct responses by first occurrence within each row to avoid shuffling response IDs.
    is_first_occurrence = (
        F.array_position("ticked", F.col("choice")) == F.col("place") + 1
    )
    choice_counts_df = (
        valid_df.select(
            "survey", _extract_selected_choices()["mention"].alias("ticked")
        )
        .select(
            "survey", "ticked", F.posexplode_outer("ticked").alias("place", "choice")
        )
        .filter(F.col("choice").isNotNull())
        .groupBy("survey", "choice")
        .agg(
            F.count("*").alias("mentions"),
            F.count_if(is_first_occurrence).alias("responses"),
            F.count_if(F.col("place") == 0).alias("first_ticks"),
        )
    )
    return with_running_totals(
        choice_counts_df, ["survey"], ["choice"], ["mentions", "first_ticks"]
    ).select(
        "survey",
        "choice",
        "mentions",
        "responses",
        percent("mentions", "mentions_total", half_even=True).alias("pct_mentions"),
        percent("responses", "first_ticks_total", half_even=True).alias(
            "pct_responses"
        ),
    )
