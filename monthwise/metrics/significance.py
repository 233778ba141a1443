"""Statistical significance tests for month-over-month metric changes."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.dates import month_start
from monthwise.functions.numbers import to_wide_decimal
from monthwise.functions.scores import (
    DETRACTOR,
    EASY,
    PROMOTER,
    UNCLASSIFIED,
    nps_class,
)
from monthwise.metrics.attribution import monthly_funnel
from monthwise.metrics.campaigns import GROUP_COLUMNS
from monthwise.metrics.clickstream import TARGETS, Target
from monthwise.metrics.responses import Responses
from monthwise.metrics.surveys import count_effort_labels
from monthwise.operators.ordering import with_rank
from monthwise.operators.presentation import union_tables
from monthwise.period import DateRange, Period
from monthwise.runtime.folders import materialize

FALSE_DISCOVERY_RATE = 0.05

# A tally's columns other than its group keys: the month, the total observation count, and the
# counts scored 100 (ups) and -100 (downs). All other observations score 0.
_TALLY_COLUMNS = ("month", "observations", "ups", "downs")


def _select_tally_columns(
    df: DataFrame, group_cols: Sequence[Column | str], *values: Column
) -> DataFrame:
    return df.select(
        *group_cols, *[value.alias(name) for value, name in zip(values, _TALLY_COLUMNS)]
    )


def nps_tallies(scores: DataFrame, days: DateRange) -> DataFrame:
    """Return one tally per NPS response, scoring promoters as 100 and detractors as -100."""
    indicators = [
        (nps_class("score") == label).cast("long") for label in (PROMOTER, DETRACTOR)
    ]
    scores_in_range = scores.filter(days.contains("response_date"))
    group_cols = [F.lit("nps").alias("metric")]
    return _select_tally_columns(
        scores_in_range, group_cols, month_start("response_date"), F.lit(1), *indicators
    )


def ease_tallies(responses: Responses, specs: DataFrame, days: DateRange) -> DataFrame:
    """Tally each survey's classified effort answers, scoring easy answers as 100."""
    effort_class = F.col("effort_class")
    answers = F.col("answers")
    label_counts = count_effort_labels(responses, specs, days).filter(
        effort_class != UNCLASSIFIED
    )
    group_cols = [F.lit("pct_easy").alias("metric"), "survey"]
    is_easy = (effort_class == EASY).cast("int")
    return _select_tally_columns(
        label_counts, group_cols, F.col("month"), answers, is_easy * answers, F.lit(0)
    )


def conversion_tallies(
    events: DataFrame,
    campaigns: DataFrame,
    tracks: DataFrame,
    days: DateRange,
    targets: Sequence[Target] = TARGETS,
) -> DataFrame:
    """Tally openers per campaign group and target, scoring those who visited the same day as 100."""
    funnel = monthly_funnel(events, campaigns, tracks, days, targets=targets).filter(
        "opened > 0"
    )
    metric_cols = [f"conv_{target.name}" for target in targets]
    by_target = funnel.unpivot(
        [*GROUP_COLUMNS, "month", "opened"], metric_cols, "metric", "converted"
    )
    values = map(F.col, ("month", "opened", "converted"))
    return _select_tally_columns(
        by_target, ["metric", *GROUP_COLUMNS], *values, F.lit(0)
    )


def _two_sided_p_values(z_scores: pa.Array) -> pa.Array:
    p_values = [
        math.erfc(abs(z) / math.sqrt(2)) for z in z_scores.fill_null(0).to_pylist()
    ]
    return pa.array(p_values, pa.float64())


def with_fdr_significance(
    tests: DataFrame, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add ``is_significant`` for each ``z_score`` using the Benjamini-Hochberg (1995) procedure.

    The expected share of false positives among the significant rows is at most ``fdr``. Rows with
    a null ``z_score`` do not count as tests.
    """
    tests = materialize(tests)
    abs_z = F.abs("z_score")
    scored_tests = tests.select(abs_z.alias("size"), F.lit(1).alias("tests")).dropna()
    p_value = F.arrow_udf(_two_sided_p_values, "double")("size")
    z_threshold = (
        with_rank(scored_tests, [], [F.desc("size")], totals=["tests"])
        .filter(p_value <= fdr * F.col("rank_no") / F.col("tests_total"))
        .agg(F.min("size"))
    )
    return tests.withColumn(
        "is_significant", F.coalesce(abs_z >= z_threshold.scalar(), F.lit(False))
    )


def compare_monthly_rates(
    tallies: Sequence[DataFrame], period: Period, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Compare each group's monthly mean with the previous month's using a pooled two-sample z-test.

    Groups with no observations in one of the two months are excluded. ``z_score`` is null when all
    observations are equal. The false discovery rate correction is applied across all ``tallies``.
    """
    all_tallies = union_tables(tallies)
    group_cols = [name for name in all_tallies.columns if name not in _TALLY_COLUMNS]

    def sum_for_month(month: Period, value: Column) -> Column:
        return F.sum(F.when(F.col("month") == month.start, value))

    size = F.col("observations")
    prev_size = F.col("prev_observations")
    net = F.col("ups") - F.col("downs")
    nonzero_count = F.col("ups") + F.col("downs")
    pooled_size = size + prev_size
    pooled_net = to_wide_decimal(F.col("net") + F.col("prev_net"))
    # Use integer arithmetic so that identical observations have a variance of exactly 0.
    numerator = (to_wide_decimal("squares") * to_wide_decimal(pooled_size)).cast(
        "decimal(38,0)"
    ) - pooled_net * pooled_net
    variance = 100**2 * numerator.cast("double") / pooled_size / pooled_size
    change = F.col("rate") - F.col("prev_rate")
    std_error = F.col("std_error")
    comparisons = (
        all_tallies.groupBy(*group_cols)
        .agg(
            sum_for_month(period, net).alias("net"),
            sum_for_month(period.previous, net).alias("prev_net"),
            (
                sum_for_month(period, nonzero_count)
                + sum_for_month(period.previous, nonzero_count)
            ).alias("squares"),
            sum_for_month(period.previous, size).alias("prev_observations"),
            sum_for_month(period, size).alias("observations"),
        )
        .filter((size > 0) & (prev_size > 0))
        .select(
            *group_cols,
            size,
            (100 * F.col("net") / size).alias("rate"),
            prev_size,
            (100 * F.col("prev_net") / prev_size).alias("prev_rate"),
            F.sqrt(variance * (1 / size + 1 / prev_size)).alias("std_error"),
        )
        .withColumn("z_score", F.try_divide(change, std_error))
    )
    return with_fdr_significance(comparisons, fdr)
