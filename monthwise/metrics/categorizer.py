"""Theme classification with a pluggable categorizer, such as an LLM, and reply validation."""

from __future__ import annotations

import inspect
import json
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthwise.functions.columns import evaluate_once
from monthwise.functions.documents import parse_strict_json
from monthwise.functions.numbers import percent
from monthwise.functions.text import fold_batch, strip_text
from monthwise.metrics.doubts import (
    BATCH_SIZE,
    OTHER_THEME,
    Themes,
    mention_order,
    row_locality_key,
)
from monthwise.operators.ordering import get_top_n_rows, with_row_numbers, with_rank
from monthwise.operators.presentation import union_tables
from monthwise.runtime.folders import materialize

# Takes a survey key and a batch of mentions, and returns text containing a JSON array of themes.
# If it declares parameters named in _CONTEXT_COLUMNS, it also receives the theme names it returned
# for an earlier batch of the survey (``known``) and the current batch number (``batch_no``).
Categorizer = Callable[[str, list[str]], str]

# JSON field names for a theme's name, count and percentage in a reply.
NAME = "categoria"
COUNT = "cantidad"
SHARE = "porcentaje"
FEWEST_THEMES, MOST_THEMES = 5, 8

_REPLY_SCHEMA = f"array<struct<{NAME}: variant, {COUNT}: variant, {SHARE}: variant>>"
_CONTEXT_COLUMNS = ("known", "batch_no")
_BULLET = "- "
_PROMPT_TEMPLATE = """\
Below are {size} comments from the survey "{survey}". Sort them into {fewest} to {most} themes.
Answer with nothing but a JSON array that has one object per theme, with the members
"{name}" (a short name), "{count}" (its number of comments) and "{share}" (their percentage).
{hint}
{comments}"""
_KNOWN_NAMES_HINT = "Use these names wherever they fit: {names}.\n"

# A task retry repeats every categorizer call in that task, so use several small tasks per core.
_TASKS_PER_CORE = 4


def _collect_ordered_mentions() -> Column:
    return F.sort_array(F.collect_list(F.struct("row_no", "mention")))["mention"]


def build_first_batches(mentions: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Collect each survey's first ``batch_size`` mentions, in source order, into ``batch``."""
    return (
        get_top_n_rows(
            mentions, ["survey"], mention_order(), batch_size, row_locality_key()
        )
        .groupBy("survey")
        .agg(_collect_ordered_mentions().alias("batch"))
    )


def build_round_robin_batches(
    mentions: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Distribute each survey's mentions round-robin over as few batches as ``batch_size`` allows."""
    numbered_df = with_row_numbers(mentions, ["survey"], "row_seq", "place")
    batch_no = (F.col("row_no") - 1) % F.ceil(F.col("row_count") / batch_size)
    return numbered_df.groupBy("survey", batch_no.alias("batch_no")).agg(
        _collect_ordered_mentions().alias("batch"), F.count("*").alias("mentions_sent")
    )


def build_consecutive_batches(
    numbered_mentions: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split each survey's mentions, ordered by ``mention_no``, into batches numbered from 1."""
    batch_no = F.call_function("div", F.col("row_no") - 1, F.lit(batch_size)) + 1
    return (
        numbered_mentions.withColumnRenamed("mention_no", "row_no")
        .groupBy("survey", batch_no.alias("batch_no"))
        .agg(
            _collect_ordered_mentions().alias("batch"),
            F.count("*").alias("mentions_sent"),
        )
    )


def format_prompt_batches(
    mentions: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return each survey's first batch as a bulleted list, with its total mention count."""
    mentions = materialize(mentions)
    totals_df = mentions.groupBy("survey").agg(F.count("*").alias("total_mentions"))
    return totals_df.join(build_first_batches(mentions, batch_size), "survey").select(
        "survey",
        "total_mentions",
        F.size("batch").alias("batch_mentions"),
        F.concat(F.lit(_BULLET), F.array_join("batch", f"\n{_BULLET}")).alias(
            "batch_text"
        ),
    )


def make_model_categorizer(completion_fn: Callable[[str], str]) -> Categorizer:
    """Build a categorizer from a function that sends a prompt to a model and returns its text.

    The categorizer also accepts ``known``, the theme names from another batch of the same survey.
    """

    def categorize(survey: str, batch: list[str], known: Sequence[str] = ()) -> str:
        return completion_fn(
            _PROMPT_TEMPLATE.format(
                size=len(batch),
                survey=survey,
                fewest=FEWEST_THEMES,
                most=MOST_THEMES,
                name=NAME,
                count=COUNT,
                share=SHARE,
                hint=(
                    _KNOWN_NAMES_HINT.format(
                        names=json.dumps(known, ensure_ascii=False)
                    )
                    if known
                    else ""
                ),
                comments="\n".join(_BULLET + mention for mention in batch),
            )
        )

    return categorize


def make_keyword_categorizer(themes: Themes) -> Categorizer:
    """Build a deterministic categorizer that assigns the first theme with a matching keyword."""

    def match_theme(normalized_text: str) -> str:
        matches = (
            name
            for name, keywords in themes.items()
            if any(kw in normalized_text for kw in keywords)
        )
        return next(matches, OTHER_THEME)

    def categorize(survey: str, batch: list[str]) -> str:
        counts = Counter(map(match_theme, fold_batch(pa.array(batch)).to_pylist()))
        return json.dumps(
            [
                {
                    NAME: name,
                    COUNT: n,
                    SHARE: float(round(Fraction(100 * n, len(batch)), 1)),
                }
                for name, n in sorted(
                    counts.items(), key=lambda item: (-item[1], item[0])
                )
            ]
        )

    return categorize


def apply_categorizer(batches: DataFrame, categorizer: Categorizer) -> DataFrame:
    """Replace each ``batch`` with the categorizer's ``reply_text`` or the ``error`` it raised.

    The calls run on the executors each time the result is evaluated, so materialize it before use.
    """
    passthrough_cols = [
        name for name in batches.columns if name not in ("batch", "known")
    ]
    context_cols = [
        name
        for name in _CONTEXT_COLUMNS
        if name in inspect.signature(categorizer).parameters
    ]

    def categorize_row(row: dict) -> tuple[pa.Scalar | None, str | None]:
        context = {
            name: row[name] for name in context_cols if row.get(name) is not None
        }
        try:
            return (
                pa.scalar(
                    categorizer(row["survey"], row["batch"], **context), pa.string()
                ),
                None,
            )
        except Exception as error:
            return None, repr(error)

    def categorize_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            output_batch = record_batch.select(passthrough_cols)
            for name, values in zip(
                ("reply_text", "error"),
                zip(*map(categorize_row, record_batch.to_pylist())),
            ):
                output_batch = output_batch.append_column(
                    name, pa.array(values, pa.string())
                )
            yield output_batch

    schema = StructType([batches.schema[name] for name in passthrough_cols])
    num_partitions = (
        _TASKS_PER_CORE * batches.sparkSession.sparkContext.defaultParallelism
    )
    return batches.repartition(num_partitions, *passthrough_cols).mapInArrow(
        categorize_partition, schema.add("reply_text", "string").add("error", "string")
    )


def _with_themes(replies: DataFrame) -> DataFrame:
    """Add ``themes``, parsed from the JSON in a reply's outermost brackets, or null if invalid."""
    json_text = F.regexp_extract("reply_text", r"(?s)\A[^\[]*+(\[.*\])", 1)
    elements = parse_strict_json(json_text, _REPLY_SCHEMA)

    def is_valid_theme(element: Column) -> Column:
        def is_null_or_type(field: str, type_pattern: str) -> Column:
            value = element[field]
            return value.isNull() | F.schema_of_variant(value).rlike(
                f"^(VOID|{type_pattern})"
            )

        return (
            element.isNotNull()
            & is_null_or_type(NAME, "STRING")
            & is_null_or_type(COUNT, "BIGINT")
            & is_null_or_type(SHARE, "BIGINT|DECIMAL|DOUBLE")
        )

    def to_theme_struct(element: Column) -> Column:
        def cast_field(field: str, data_type: str, default: object) -> Column:
            value = element[field]
            return F.when(value.isNull(), default).otherwise(value.try_cast(data_type))

        return F.struct(
            cast_field(NAME, "string", "").alias("theme"),
            cast_field(COUNT, "bigint", 0).alias("responses"),
            cast_field(SHARE, "double", 0.0).alias("pct_total"),
        )

    return replies.withColumn("themes", evaluate_once(elements)).withColumn(
        "themes",
        F.when(
            F.forall("themes", is_valid_theme), F.transform("themes", to_theme_struct)
        ),
    )


def parse_replies(replies: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each ``reply_text`` into one row per theme, or one ``empty``/``unreadable`` row."""
    status = (
        F.when(F.col("place").isNotNull(), "ok")
        .when(F.col("readable"), "empty")
        .otherwise("unreadable")
    )
    return (
        _with_themes(replies)
        .withColumn("readable", F.col("themes").isNotNull())
        .select(
            *passthrough_cols,
            "readable",
            F.posexplode_outer("themes").alias("place", "element"),
        )
        .select(
            *passthrough_cols,
            F.coalesce(F.col("place") + 1, F.lit(0)).alias("element_no"),
            "element.*",
            status.alias("status"),
        )
    )


def _with_audit_columns(replies: DataFrame, min_themes: Column | int) -> DataFrame:
    """Add ``themes``, ``n_themes``, ``counted`` (the sum of theme counts) and ``verdict``."""
    distinct_names = F.array_distinct(F.filter("themes.theme", lambda name: name != ""))
    exact_sum = F.aggregate(
        "themes.responses",
        F.lit(0).cast("decimal(38,0)"),
        lambda acc, count: acc + F.coalesce(count, F.lit(0)),
    )
    n_themes = F.col("n_themes")
    verdict = (
        F.when(n_themes.isNull(), "unreadable")
        .when(~n_themes.between(min_themes, MOST_THEMES), "theme_count")
        .when(F.array_size(distinct_names) < n_themes, "theme_names")
        .when(~F.col("counted").eqNullSafe(F.col("mentions_sent")), "count_mismatch")
        .otherwise("ok")
    )
    return (
        _with_themes(replies)
        .withColumns(
            {
                "n_themes": F.array_size("themes"),
                "counted": exact_sum.try_cast("bigint"),
            }
        )
        .withColumn("verdict", verdict)
    )


def audit_replies(replies: DataFrame) -> DataFrame:
    """Check that each reply has the requested number of distinct themes and its counts reconcile."""
    theme_count = F.col("n_themes").alias("themes")
    return _with_audit_columns(replies, FEWEST_THEMES).select(
        "reply_id", "survey", "mentions_sent", theme_count, "counted", "verdict"
    )


def with_verdicts(replies: DataFrame) -> DataFrame:
    """Add the parsed ``themes`` and the audit ``verdict``, which is ``failed`` if the call raised."""
    verdict = F.when(F.col("error").isNotNull(), "failed").otherwise(F.col("verdict"))
    audited_df = _with_audit_columns(replies, FEWEST_THEMES)
    return audited_df.select(*replies.columns, "themes", verdict.alias("verdict"))


def aggregate_accepted_themes(batches: DataFrame) -> DataFrame:
    """Sum mentions per survey and theme over the batches whose ``verdict`` is ``ok``.

    All other batches roll up into one ``rejected`` row per survey, so the totals still reconcile.
    """
    is_ok = F.col("verdict") == "ok"
    mention_count = F.coalesce("responses", F.lit(0))
    accepted_df = (
        batches.filter(is_ok).select("survey", F.inline("themes")).drop("pct_total")
    )
    rejected_df = batches.filter(~is_ok).select(
        "survey", F.col("mentions_sent").alias("responses")
    )
    themes_df = (
        union_tables([accepted_df, rejected_df])
        .groupBy("survey", "theme")
        .agg(F.sum(mention_count).alias("responses"), F.count("*").alias("batches"))
    )
    return with_rank(
        themes_df, ["survey"], [F.desc("responses"), "theme"], ["responses"]
    ).select(
        "survey",
        "theme",
        "responses",
        percent("responses", "responses_total", half_even=True).alias("pct_total"),
        "batches",
        F.when(F.col("theme").isNull(), "rejected").otherwise("ok").alias("status"),
    )


def validate_batches(replies: DataFrame) -> DataFrame:
    """Return each batch's ``themes`` and ``status``, either ``failed`` or the audit verdict."""
    has_negative_count = F.exists("themes.responses", lambda count: count < 0)
    status = (
        F.when(F.col("error").isNotNull(), "failed")
        .when((F.col("verdict") == "ok") & has_negative_count, "count_mismatch")
        .otherwise(F.col("verdict"))
    )
    audited_df = _with_audit_columns(
        replies, F.least(F.lit(FEWEST_THEMES), "mentions_sent")
    )
    return audited_df.select(
        "survey", "batch_no", "mentions_sent", "themes", status.alias("status")
    )


def merge_batch_themes(validated_batches: DataFrame) -> DataFrame:
    """Merge each survey's themes across batches, ranked by count. Every mention is counted once.

    Theme names are matched case-insensitively. If there are more than ``MOST_THEMES``, the smallest
    roll up into ``other``. Mentions from batches without a valid reply are grouped by status, in
    rows with a null theme and ``element_no`` 0.
    """
    is_ok = F.col("status") == "ok"
    survey_window = Window.partitionBy("survey")
    normalized_name = F.lower(strip_text("theme"))
    responses = F.col("responses")
    themes_df = (
        validated_batches.filter(is_ok)
        .select("survey", F.inline("themes"))
        .groupBy("survey", normalized_name.alias("name"))
        .agg(
            F.min("theme").alias("theme"),
            F.sum(F.nvl(responses, F.lit(0))).alias("responses"),
        )
    )
    sort_keys = [F.col("name") == OTHER_THEME, F.desc("responses"), "name"]
    ranked_df = with_rank(
        themes_df.withColumn("names", F.lit(1)), ["survey"], sort_keys, totals=["names"]
    )
    exceeds_limit = (F.col("names_total") > MOST_THEMES) & (
        F.col("rank_no") >= MOST_THEMES
    )
    merged_df = ranked_df.select(
        "survey",
        F.when(exceeds_limit, OTHER_THEME).otherwise(F.col("theme")).alias("theme"),
        "responses",
        F.lit("ok").alias("status"),
    )
    rejected_df = validated_batches.filter(~is_ok).withColumn(
        "responses", F.col("mentions_sent")
    )
    theme_rank = F.row_number().over(
        survey_window.orderBy(~is_ok, F.desc("responses"), "theme")
    )
    return (
        union_tables([merged_df, rejected_df.select("survey", "responses", "status")])
        .groupBy("survey", "theme", "status")
        .agg(F.sum("responses").alias("responses"))
        .select(
            "survey",
            F.when(is_ok, theme_rank).otherwise(0).alias("element_no"),
            "theme",
            "responses",
            percent(
                "responses", F.sum(responses).over(survey_window), half_even=True
            ).alias("pct_total"),
            "status",
        )
    )
