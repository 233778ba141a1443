"""Metrics for the survey cards: customer effort, completion time and awareness.

Percentages and minutes on these cards use half-even rounding.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.columns import evaluate_once
from monthwise.functions.dates import month_key, month_name, month_start
from monthwise.functions.numbers import parse_number, percent, ratio, to_wide_decimal
from monthwise.functions.scores import (
    CLASSIFIED_COUNTS,
    EFFORT_SCALE,
    UNCLASSIFIED,
    effort_class,
    effort_class_of_code,
    effort_class_on_scale,
    effort_counts,
)
from monthwise.functions.text import strip_if_longer_than
from monthwise.metrics.doubts import DOUBT_ROLES, build_mention_array
from monthwise.metrics.responses import (
    DISPLAY_ORDER,
    Responses,
    is_configured,
    started_within,
    get_valid_responses,
    with_role_answers,
    with_duration,
    with_prefixed_answers,
)
from monthwise.operators.histograms import describe_histogram
from monthwise.operators.ordering import with_rank
from monthwise.period import TREND_MONTHS, DateRange, Period
from monthwise.runtime.sizing import broadcast_if_small

# Completion times outside these bounds, in seconds, are outliers.
DURATION_BOUNDS = (20, 3600)

# An awareness answer must be longer than this, which rules out one-digit codes.
SHORT_ANSWER_LENGTH = 1

# Durations are stored as integer nanoseconds so that sums and midpoints are exact.
_TICKS_PER_SECOND = 10**9


def _effort_shares(class_counts: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Convert ``answers`` counts per survey, month and effort class to monthly percentages."""
    pct_cols = [
        percent(F.nullif(F.col(name), F.lit(0)), "responses", half_even=True).alias(
            f"pct_{name}"
        )
        for name in CLASSIFIED_COUNTS
    ]
    return (
        class_counts.groupBy("survey", "month")
        .agg(*effort_counts("effort_class", F.col("answers")))
        .withColumn("responses", sum(map(F.col, CLASSIFIED_COUNTS)))
        .filter((F.col("responses") > 0) | keep_empty)
        .select("survey", month_key("month").alias("month"), *pct_cols, "responses")
    )


def count_effort_labels(
    responses: Responses, specs: DataFrame, date_range: DateRange
) -> DataFrame:
    """Count ``answers`` per survey, month and ``effort_answer``, and add the ``effort_class``."""
    return (
        get_valid_responses(responses, specs, date_range, ["effort"])
        .filter("has_effort")
        .groupBy("survey", month_start("started_at").alias("month"), "effort_answer")
        .agg(F.count("*").alias("answers"))
        .withColumn("effort_class", evaluate_once(effort_class("effort_answer")))
    )


def ces_trend(
    responses: Responses,
    specs: DataFrame,
    period: Period,
    months: int = TREND_MONTHS,
    order: Sequence[str] = (),
) -> DataFrame:
    """Return the easy, neutral and difficult shares of classified answers per survey and month.

    A class without answers has a null share. Labels are aggregated first, so each is normalized
    only once. Surveys listed in ``order`` come first, in that order; the rest are sorted by key.
    """
    shares = _effort_shares(
        count_effort_labels(responses, specs, period.whole_months(months))
    )
    month_label = month_name("month", short=True).alias("month_label")
    priority_order = [F.col("survey") != survey for survey in order]
    trend = shares.select("survey", "month", month_label, *shares.columns[2:])
    return trend.orderBy(*priority_order, "survey", "month")


def effort_cards(
    responses: Responses,
    specs: DataFrame,
    period: Period,
    scales: DataFrame,
    order: Sequence[str] = (),
    months: int = TREND_MONTHS,
) -> DataFrame:
    """Return the effort trend as one numbered card per survey, with a status for missing data.

    ``scales`` maps some surveys to an ``effort_scale`` used to classify their one-digit answers;
    all other answers are classified as labels. Surveys listed in ``order`` come first, in that
    order; the rest follow in display order.
    """
    scale_class = effort_class_on_scale("effort_answer", F.col("effort_scale"))
    class_counts = (
        count_effort_labels(responses, specs, period.whole_months(months))
        .join(
            broadcast_if_small(scales.select("survey", "effort_scale")),
            "survey",
            "left",
        )
        .withColumn("effort_class", F.coalesce(scale_class, "effort_class"))
    )
    # Keep each survey's top-ranked month even if it has no classified answers, to distinguish
    # "no_valid_answers" from "no_responses".
    has_metrics = F.col("responses") > 0
    month_rank = F.row_number().over(
        Window.partitionBy("survey").orderBy(F.desc("responses"))
    )
    shares = _effort_shares(class_counts, keep_empty=True).withColumn(
        "place", month_rank
    )
    priority_order = [F.col("survey") != survey for survey in order]
    cards = with_rank(specs, [], [*priority_order, *DISPLAY_ORDER]).join(
        shares.filter(has_metrics | (F.col("place") == 1)), "survey", "left"
    )
    status = (
        F.when(has_metrics, "ok")
        .when(~is_configured(), "not_configured")
        .when(F.col("place").isNull(), "no_responses")
        .otherwise("no_valid_answers")
    )
    month = F.when(has_metrics, F.col("month"))
    return cards.select(
        F.col("rank_no").alias("card_no"),
        "survey",
        month.alias("month"),
        month_name(month, short=True).alias("month_label"),
        *[f"pct_{name}" for name in CLASSIFIED_COUNTS],
        F.coalesce("responses", F.lit(0)).alias("responses"),
        status.alias("status"),
    ).orderBy("card_no", "month")


def ces_trend_from_codes(
    typed_responses: DataFrame,
    specs: DataFrame,
    period: Period,
    months: int = TREND_MONTHS,
    scale: Mapping[str, Sequence[int]] = EFFORT_SCALE,
) -> DataFrame:
    """Compute the effort trend from typed archive responses, whose answers are scale codes."""
    valid_df = typed_responses.filter(
        F.coalesce("is_finished", F.lit(True))
        & ~F.coalesce("is_preview", F.lit(False))
        & started_within(period.whole_months(months))
    )
    return _effort_shares(
        with_role_answers(
            with_prefixed_answers(valid_df, "started_at"), specs, ["effort"]
        ).select(
            "survey",
            month_start("started_at").alias("month"),
            effort_class_of_code("effort_answer", scale).alias("effort_class"),
            F.lit(1).alias("answers"),
        )
    )


def effort_label_classes(responses: Responses, specs: DataFrame) -> DataFrame:
    """Return each survey's distinct effort labels with their class and response count."""
    return (
        get_valid_responses(responses, specs, roles=["effort"])
        .groupBy("survey", F.col("effort_answer").alias("label"))
        .agg(F.count("*").alias("responses"))
        .select(
            "survey", "label", effort_class("label").alias("effort_class"), "responses"
        )
    )


def daily_effort_counts(responses: Responses, specs: DataFrame) -> DataFrame:
    """Count responses per effort class, by survey and day. Also supports streaming DataFrames."""
    return (
        get_valid_responses(responses, specs, roles=["effort"])
        .withColumn("effort_class", effort_class("effort_answer"))
        .groupBy("survey", F.to_date("started_at").alias("day"))
        .agg(*effort_counts("effort_class"))
    )


def _with_valid_seconds(valid_df: DataFrame, bounds: tuple[float, float]) -> DataFrame:
    """Add ``seconds``: the duration if it is a number within the bounds, otherwise null."""
    parsed = with_duration(valid_df).withColumn(
        "seconds", evaluate_once(parse_number("duration_seconds"))
    )
    return parsed.withColumn(
        "seconds", F.when(F.col("seconds").between(*bounds), F.col("seconds"))
    )


def _describe_durations(
    valid_df: DataFrame,
    bounds: tuple[float, float],
    extra_counts: list[Column],
    keys: Sequence[str] = ("survey",),
) -> DataFrame:
    """Compute statistics of the in-bounds durations, in ticks, and ``extra_counts`` per group."""
    ticks = F.rint(F.col("seconds") * _TICKS_PER_SECOND).cast("long").alias("ticks")
    histogram = (
        _with_valid_seconds(valid_df, bounds)
        .groupBy(*keys, ticks)
        .agg(F.count("seconds").alias("kept"), *extra_counts)
    )
    sums = [F.sum(name).alias(name) for name in histogram.columns[len(keys) + 2 :]]
    return describe_histogram(histogram, keys, "ticks", "kept", *sums)


def _mean_minutes(total_ticks: Column | str, count: Column | int = 1) -> Column:
    """Return the mean, in minutes, of ``count`` durations that sum to ``total_ticks``."""
    return ratio(
        total_ticks,
        to_wide_decimal(F.lit(60 * _TICKS_PER_SECOND)) * count,
        half_even=True,
    )


def _median_minutes() -> Column:
    return _mean_minutes(F.col("lower_middle") + F.col("upper_middle"), 2).alias(
        "median_min"
    )


def response_time(
    responses: Responses,
    specs: DataFrame,
    period: Period,
    bounds: tuple[float, float] = DURATION_BOUNDS,
) -> DataFrame:
    """Return the mean, exact median, min and max completion minutes per survey, with a status."""
    valid_df = get_valid_responses(responses, specs, period.days)
    stats = _describe_durations(
        valid_df, bounds, [F.count("duration_seconds").alias("timed")]
    )
    status = (
        F.when(~is_configured(), "not_configured")
        .when(F.col("size").isNull(), "no_responses")
        .when(F.col("timed") == 0, "no_duration_data")
        .when(F.col("size") == 0, "no_valid_answers")
        .otherwise("ok")
    )
    all_surveys = specs.join(stats, "survey", "left").orderBy(*DISPLAY_ORDER)
    return all_surveys.select(
        "survey",
        "display_order",
        _mean_minutes("total", F.col("size")).alias("mean_min"),
        _median_minutes(),
        _mean_minutes("lowest").alias("min_min"),
        _mean_minutes("highest").alias("max_min"),
        F.coalesce("size", F.lit(0)).alias("responses"),
        status.alias("status"),
    )


def approx_response_time_quantiles(
    responses: Responses,
    specs: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    accuracy: int = 1_000,
    bounds: tuple[float, float] = DURATION_BOUNDS,
) -> DataFrame:
    """Estimate percentiles of completion seconds per survey and month.

    The relative rank error is at most ``1 / accuracy``.
    """
    estimates = F.percentile_approx("seconds", [p / 100 for p in percentiles], accuracy)
    return (
        _with_valid_seconds(get_valid_responses(responses, specs), bounds)
        .filter(F.col("seconds").isNotNull())
        .groupBy("survey", month_start("started_at").alias("month"))
        .agg(F.count("*").alias("responses"), estimates.alias("estimates"))
        .select(
            "survey",
            month_key("month").alias("month"),
            "responses",
            *[
                F.get("estimates", i).alias(f"p{p}_seconds")
                for i, p in enumerate(percentiles)
            ],
        )
    )


def awareness(
    responses: Responses, specs: DataFrame, period: Period, survey: str
) -> DataFrame:
    """Rank the answers to one survey's awareness question by frequency."""
    survey_spec = specs.filter(F.col("survey") == survey)
    answer_counts = (
        get_valid_responses(responses, survey_spec, period.days, ["awareness"])
        .select(
            evaluate_once(
                strip_if_longer_than("awareness_answer", SHORT_ANSWER_LENGTH)
            ).alias("answer")
        )
        .filter(F.col("answer").isNotNull())
        .groupBy("answer")
        .agg(F.count("*").alias("responses"))
    )
    ranked = with_rank(
        answer_counts, [], [F.desc("responses"), "answer"], totals=["responses"]
    )
    return ranked.orderBy("rank_no").select(
        "rank_no",
        "answer",
        "responses",
        percent("responses", "responses_total", half_even=True).alias("pct_total"),
    )


def survey_coverage(
    responses: Responses,
    specs: DataFrame,
    period: Period,
    months: int = TREND_MONTHS,
    bounds: tuple[float, float] = DURATION_BOUNDS,
) -> DataFrame:
    """Report whether each survey's effort, duration and doubts cards have data, and if not, why."""
    valid_df = get_valid_responses(
        responses, specs, period.whole_months(months), ["effort", *DOUBT_ROLES]
    )
    in_month = started_within(period.days)
    monthly_aggs = {
        "in_month": F.count_if(in_month),
        "timed": F.count(F.when(in_month, F.col("duration_seconds"))),
        "kept": F.count(F.when(in_month, F.col("seconds"))),
        "mentions": F.sum(F.when(in_month, F.size(build_mention_array()))),
    }
    is_classified = effort_class("effort_answer") != UNCLASSIFIED
    counts = (
        _with_valid_seconds(valid_df, bounds)
        .groupBy("survey", "effort_answer")
        .agg(
            F.count("*").alias("in_trend"),
            *[agg.alias(name) for name, agg in monthly_aggs.items()],
        )
        .withColumn("classified", F.when(is_classified, F.col("in_trend")))
        .groupBy("survey")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("in_trend", "classified", *monthly_aggs)
            ]
        )
    )

    def build_card(
        metric: str, total_col: str, usable_col: str, fallback_status: Column | str
    ) -> Column:
        status = (
            F.when(~is_configured(), "not_configured")
            .when(F.col(total_col) == 0, "no_responses")
            .when(F.col(usable_col) > 0, "ok")
            .otherwise(fallback_status)
        )
        return F.struct(
            F.lit(metric).alias("metric"),
            F.col(total_col).alias("valid_responses"),
            F.col(usable_col).alias("usable"),
            status.alias("status"),
        )

    no_duration_status = F.when(F.col("timed") == 0, "no_duration_data").otherwise(
        "no_valid_answers"
    )
    cards = F.array(
        build_card("effort", "in_trend", "classified", "no_valid_answers"),
        build_card("duration", "in_month", "kept", no_duration_status),
        build_card("doubts", "in_month", "mentions", "no_text"),
    )
    return (
        specs.join(counts, "survey", "left").fillna(0).select("survey", F.inline(cards))
    )


def _aggregate_survey_metrics(
    valid_df: DataFrame, keys: Sequence[str], bounds: tuple[float, float]
) -> DataFrame:
    """Aggregate responses, effort counts, median minutes and mentions per group.

    The last two use the same cutoff as the monthly cards: exactly 23:59:59 on the month's last day.
    """
    month_cutoff = F.last_day("started_at").cast("timestamp_ntz") + F.expr(
        "INTERVAL 86399 SECONDS"
    )
    within_cutoff = F.col("started_at") <= month_cutoff
    count_aggs = [
        F.count("*").alias("responses"),
        *effort_counts("effort_class"),
        F.sum(F.when(within_cutoff, F.size(build_mention_array())).otherwise(0)).alias(
            "mentions"
        ),
    ]
    classified = (
        with_duration(valid_df)
        .withColumn(
            "duration_seconds", F.when(within_cutoff, F.col("duration_seconds"))
        )
        .withColumn("effort_class", evaluate_once(effort_class("effort_answer")))
    )
    return _describe_durations(classified, bounds, count_aggs, keys).select(
        *keys, "responses", *CLASSIFIED_COUNTS, _median_minutes(), "mentions"
    )


def monthly_survey_figures(
    responses: Responses,
    specs: DataFrame,
    bounds: tuple[float, float] = DURATION_BOUNDS,
) -> DataFrame:
    """Compute :func:`survey_figures` for every survey and month with responses, in one pass."""
    valid_df = get_valid_responses(responses, specs, roles=["effort", *DOUBT_ROLES])
    monthly_df = valid_df.withColumn("month", month_start("started_at"))
    return _aggregate_survey_metrics(
        monthly_df, ["survey", "month"], bounds
    ).withColumn("month", month_key("month"))


def survey_figures(
    responses: Responses,
    specs: DataFrame,
    period: Period,
    bounds: tuple[float, float] = DURATION_BOUNDS,
) -> DataFrame:
    """Compute each survey's responses, effort counts, median minutes and mentions in one pass."""
    valid_df = get_valid_responses(
        responses, specs, period.days, ["effort", *DOUBT_ROLES]
    )
    metrics = specs.select("survey").join(
        _aggregate_survey_metrics(valid_df, ["survey"], bounds), "survey", "left"
    )
    return metrics.fillna(0, ["responses", *CLASSIFIED_COUNTS, "mentions"])
