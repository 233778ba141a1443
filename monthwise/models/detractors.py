"""Logistic regression of the odds that a respondent is an NPS detractor."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.numbers import finite_or_null
from monthwise.functions.scores import DETRACTOR, nps_class
from monthwise.metrics.campaigns import STAGES
from monthwise.metrics.experience import RECENT_DAYS
from monthwise.operators.presentation import union_tables
from monthwise.sources.tables import literal_table

TERMS = ("had_ticket", "slow_ticket", "opened_message")
SLOW_HOURS = 48
_MAX_ITERATIONS = 200


def exposure_counts(
    responses: DataFrame,
    tickets: DataFrame,
    events: DataFrame,
    recent_days: int = RECENT_DAYS,
    slow_hours: float = SLOW_HOURS,
    open_types: Sequence[str] = STAGES["opened"],
) -> DataFrame:
    """Count ``examples`` and ``detractors`` for each combination of terms (at most eight rows).

    A term is true if the user had that event 1 to ``recent_days`` days before the response. The
    three tables are unioned and aggregated to one row per user and day, which avoids join fan-out.
    """

    def select_daily_flags(df: DataFrame, time_col: str, **flags: Column) -> DataFrame:
        return df.filter(
            F.col("user_id").isNotNull() & F.col(time_col).isNotNull()
        ).select(
            "user_id",
            F.to_date(time_col).alias("day"),
            *[flag.alias(name) for name, flag in flags.items()],
        )

    true_lit = F.lit(True)
    is_slow = finite_or_null("resolution_time_hours") > slow_hours
    opens = events.filter(F.col("event_type").isin(*open_types))
    daily_activity = (
        union_tables(
            [
                select_daily_flags(
                    responses, "response_date", detracts=nps_class("score") == DETRACTOR
                ),
                select_daily_flags(
                    tickets, "created_at", had_ticket=true_lit, slow_ticket=is_slow
                ),
                select_daily_flags(opens, "event_date", opened_message=true_lit),
            ]
        )
        .groupBy("user_id", "day")
        .agg(
            F.count("detracts").alias("examples"),
            F.count_if("detracts").alias("detractors"),
            *[F.bool_or(term).alias(term) for term in TERMS],
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)

    def occurred_recently(term: str) -> Column:
        last_event_day = F.max(F.when(F.col(term), F.col("day"))).over(preceding_window)
        return F.coalesce(
            F.datediff("day", last_event_day) <= recent_days, F.lit(False)
        ).alias(term)

    return (
        daily_activity.select("examples", "detractors", *map(occurred_recently, TERMS))
        .filter(F.col("examples") > 0)
        .groupBy(*TERMS)
        .agg(
            F.sum("examples").alias("examples"), F.sum("detractors").alias("detractors")
        )
    )


def _fit_logistic(
    design: np.ndarray, examples: np.ndarray, positives: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression on grouped rows, using clipped Newton steps."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (examples * probability - positives) + penalty * coefficients
        )
        hessian = (design.T * examples * probability * (1 - probability)) @ design
        step = np.linalg.solve(hessian + penalty * np.eye(len(coefficients)), gradient)
        coefficients -= step / max(1, np.abs(step).sum())
        if np.abs(step).max() < 1e-13:
            break
    return coefficients


def detractor_odds(counts: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Return each term's ``examples``, logistic ``coefficient`` and ``odds_ratio``.

    ``counts`` is the output of :func:`exposure_counts`: a few rows of sufficient statistics.
    """
    rows = sorted(counts.select(*TERMS, "examples", "detractors").collect())
    matrix = np.array([(1, *row) for row in rows], np.int64).reshape(-1, len(TERMS) + 3)
    design = matrix[:, :-2]
    examples = matrix[:, -2]
    detractors = matrix[:, -1]
    coefficients = _fit_logistic(design, examples, detractors, penalty)
    return literal_table(
        counts.sparkSession,
        zip(
            ("intercept", *TERMS), examples @ design, coefficients, np.exp(coefficients)
        ),
        "term string, examples bigint, coefficient double, odds_ratio double",
    )
