"""Survey response jobs: audit rejected responses and categorize doubt mentions into themes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.metrics.categorizer import (
    Categorizer,
    aggregate_accepted_themes,
    build_round_robin_batches,
    apply_categorizer,
    build_consecutive_batches,
    validate_batches,
    build_first_batches,
    merge_batch_themes,
    make_model_categorizer,
    parse_replies,
    with_verdicts,
)
from monthwise.metrics.doubts import (
    BATCH_SIZE,
    doubt_mention_totals,
    get_numbered_mentions,
)
from monthwise.metrics.responses import Responses, with_validation_outcome
from monthwise.models.theme_discovery import discover_themes, theme_shares
from monthwise.operators.joins import lookup
from monthwise.operators.presentation import union_tables
from monthwise.period import Period
from monthwise.runtime.folders import Workspace
from monthwise.sources.stored import store


def store_rejected_responses(
    responses: DataFrame, specs: DataFrame, output: str
) -> DataFrame:
    """Store the responses that fail validation, and count all responses by survey and outcome."""
    outcomes = with_validation_outcome(responses, specs)
    store(outcomes.filter(F.col("outcome") != "valid"), f"{output}/rejected")
    return outcomes.groupBy("survey", "outcome").agg(
        F.count("*").alias("responses"), F.min("row_seq").alias("first_row_seq")
    )


def categorize_mentions(
    mentions: DataFrame, categorizer: Categorizer, output: str
) -> DataFrame:
    """Run a categorizer on each survey's first batch of mentions, and return the themes.

    The ``replies`` are stored before parsing, so actions on the result trigger no further calls.
    A survey whose call failed, or whose reply is empty or unparseable, gets one row with that
    ``status`` and is also written to ``problems``.
    """
    replies = store(
        apply_categorizer(build_first_batches(mentions), categorizer),
        f"{output}/replies",
    )
    themes = parse_replies(replies, "survey", "error").withColumn(
        "status",
        F.when(F.col("error").isNotNull(), "failed").otherwise(F.col("status")),
    )
    problems = themes.filter(F.col("status") != "ok").select(
        "survey", "status", "error"
    )
    store(problems, f"{output}/problems")
    return themes.drop("error")


def count_themes_by_model(
    mentions: DataFrame, complete: Callable[[str], str], output: str
) -> DataFrame:
    """Use a model to classify all of each survey's mentions into themes, in batches.

    Each survey's first batch runs first, and its theme names are passed to the remaining batches.
    The ``replies`` are stored before parsing, so actions on the result trigger no further calls.
    """
    categorizer = make_model_categorizer(complete)
    is_first = F.col("batch_no") == 0
    with Workspace() as workspace:
        batches = workspace.store(build_round_robin_batches(mentions))
        first_replies = workspace.store(
            apply_categorizer(batches.filter(is_first), categorizer)
        )
        valid_replies = validate_batches(first_replies).filter(F.col("status") == "ok")
        known_themes = valid_replies.select(
            "survey", F.col("themes.theme").alias("known")
        )
        remaining_replies = apply_categorizer(
            lookup(batches.filter(~is_first), known_themes, ["survey"], "left"),
            categorizer,
        )
        replies = store(
            first_replies.unionByName(remaining_replies), f"{output}/replies"
        )
    return merge_batch_themes(validate_batches(replies))


def categorize_all_batches(
    responses: Responses,
    specs: DataFrame,
    period: Period,
    categorizer: Categorizer,
    output: str,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Build the doubts card by categorizing all of the month's mentions in consecutive batches.

    The table at ``output`` stores each batch's ``mentions``, its raw ``reply_text`` or ``error``,
    and the ``verdict``. The card is built from that table, so actions on it trigger no further
    calls. An invalid reply or failed call affects only its own batch. Each survey's first batch
    runs first; if the categorizer has a ``known`` parameter, the remaining batches receive the
    theme names accepted from that batch.
    """
    is_first = F.col("batch_no") == 1
    with Workspace() as workspace:
        raw_batches = workspace.store(
            build_consecutive_batches(
                get_numbered_mentions(responses, specs, period), size
            )
        )
        batches = raw_batches.withColumn("mentions", F.col("batch"))
        first_replies = workspace.store(
            with_verdicts(apply_categorizer(batches.filter(is_first), categorizer))
        )
        known_themes = first_replies.filter("verdict = 'ok'").select(
            "survey", F.col("themes.theme").alias("known")
        )
        remaining_batches = lookup(
            batches.filter(~is_first), known_themes, ["survey"], "left"
        )
        replies = store(
            first_replies.unionByName(
                with_verdicts(apply_categorizer(remaining_batches, categorizer))
            ),
            output,
        )
    empty_surveys = doubt_mention_totals(responses, specs, period).filter(
        F.col("status") != "ok"
    )
    return union_tables(
        [aggregate_accepted_themes(replies), empty_surveys.drop("display_order")]
    ).fillna(0, "batches")


def store_discovered_themes(mentions: DataFrame, output: str) -> DataFrame:
    """Store ``mentions`` labeled with their discovered theme, and ``themes`` with their shares."""
    labeled_mentions = store(discover_themes(mentions), f"{output}/mentions")
    store(theme_shares(labeled_mentions), f"{output}/themes")
    return labeled_mentions
