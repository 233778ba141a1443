"""Response classification for the Net Promoter Score and the Customer Effort Score."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.columns import as_column
from monthwise.functions.text import (
    first_folded_match,
    parse_single_digit,
    strip_text,
    translate_codes,
)

PROMOTER = "promoter"
PASSIVE = "passive"
DETRACTOR = "detractor"
LOWEST_PROMOTER_SCORE = 9
LOWEST_PASSIVE_SCORE = 7

# Effort class labels, as displayed in the report.
EASY = "Facil"
NEUTRAL = "Neutro"
DIFFICULT = "Dificil"
UNCLASSIFIED = "Sin clasificar"
CLASSIFIED_COUNTS = {"easy": EASY, "neutral": NEUTRAL, "difficult": DIFFICULT}

# Substrings of ASCII-folded Portuguese answers. Neutral is checked first because its answer,
# "neither easy nor difficult", also contains the other two keywords.
EFFORT_KEYWORDS = {
    NEUTRAL: ("nem",),
    DIFFICULT: ("dificil", "dificl"),
    EASY: ("facil", "facl"),
}

# Five-point scale for exports that contain numeric codes instead of labels.
EFFORT_SCALE = {EASY: (4, 5), NEUTRAL: (3,), DIFFICULT: (1, 2)}


def nps_class(score: Column | str) -> Column:
    """Classify a score as promoter, passive or detractor.

    A null score counts as a detractor. The score range is not validated.
    """
    score = as_column(score)
    return (
        F.when(score >= LOWEST_PROMOTER_SCORE, PROMOTER)
        .when(score >= LOWEST_PASSIVE_SCORE, PASSIVE)
        .otherwise(DETRACTOR)
    )


def effort_class(
    label: Column | str, keywords: Mapping[str, Sequence[str]] = EFFORT_KEYWORDS
) -> Column:
    """Map an answer label to its effort class, ignoring case, accents and emoji."""
    return F.coalesce(first_folded_match(label, keywords), F.lit(UNCLASSIFIED))


def effort_class_of_code(
    code: Column | str, scale: Mapping[str, Sequence[int]] = EFFORT_SCALE
) -> Column:
    """Map a numeric answer code, stored as a string, to its effort class."""
    class_by_code = {
        str(point): name for name, points in scale.items() for point in points
    }
    return F.coalesce(
        translate_codes(strip_text(code), class_by_code), F.lit(UNCLASSIFIED)
    )


def effort_class_on_scale(answer: Column | str, scale: Column) -> Column:
    """Classify a single-digit answer using the row's ``scale``; return null if it is not listed.

    ``scale`` is a struct of code arrays named ``easy``, ``neutral`` and ``difficult``.
    """
    code = parse_single_digit(answer)
    classes = CLASSIFIED_COUNTS.items()
    return F.coalesce(
        *[F.when(F.array_contains(scale[name], code), label) for name, label in classes]
    )


def effort_counts(effort: Column | str, weight: Column | int = 1) -> list[Column]:
    """Build count aggregates for ``easy``, ``neutral``, ``difficult`` and ``unclassified``.

    Each row adds ``weight`` to the count for its ``effort`` class.
    """
    return [
        F.sum(F.when(as_column(effort) == label, weight).otherwise(0)).alias(name)
        for name, label in (CLASSIFIED_COUNTS | {"unclassified": UNCLASSIFIED}).items()
    ]
