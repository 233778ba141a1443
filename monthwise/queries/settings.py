"""Default settings for the built-in queries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import SparkSession

from monthwise.functions.scores import DIFFICULT, EASY, EFFORT_SCALE, NEUTRAL
from monthwise.metrics.journeys import Step
from monthwise.period import Period
from monthwise.runtime.folders import scratch_folder

REPORT_MONTH = Period(2026, 3)

# Each month's readiness for publishing is evaluated as of the end of this day.
DECISION_DAY = date(2026, 4, 18)

# Funnel pages from the simulator to plan confirmation, and the window for completing them all.
PLAN_FUNNEL = ("/simulator", "/simulator/result", "/pricing", "/pricing/confirm")
FUNNEL_CONVERSION_WINDOW = timedelta(hours=24)

# Journey steps from the simulator to payment, and the window for completing them all.
PAYMENT_JOURNEY = (
    Step("simulated", "page_tracks", "path = '/simulator'"),
    Step("saw prices", "page_tracks", "path = '/pricing'"),
    Step("paid", "payment_transactions", "amount > 0"),
)
JOURNEY_CONVERSION_WINDOW = timedelta(days=14)

# Answer codes per effort class, for surveys whose effort answers may be numeric.
EFFORT_SCALES = {
    "checkout_codes": EFFORT_SCALE,
    "plan_offers": {EASY: (5, 6, 7), NEUTRAL: (4,), DIFFICULT: (1, 2, 3)},
}

# The survey that asks whether respondents were already aware of the offer.
AWARENESS_SURVEY = "plan_offers"

# Keywords commonly found in this team's survey names.
SURVEY_NAME_KEYWORDS = ("Pulso", "Planos", "Tarifas")

# Doubt themes and their lowercase, ASCII-folded keywords. The first matching theme wins.
THEMES = {
    "fees": ("taxa", "tarifa"),
    "payout": ("prazo", "saldo"),
    "taxes": ("imposto", "fiscal"),
    "shipping": ("frete", "entrega"),
    "instalments": ("parcel", "juros"),
    "usability": ("tela", "botao"),
}

# Labels for the awareness survey's answer codes.
ANSWER_LABELS = {
    "Q1": {
        "1": "very difficult",
        "2": "difficult",
        "3": "neutral",
        "4": "easy",
        "5": "very easy",
    },
    "Q2": {"1": "uses it", "2": "heard of it", "3": "new to it"},
}

# Spark config key for a ``module:function`` that takes a prompt and returns the model's response.
MODEL_SETTING = "spark.monthwise.themeModel"


def resolve_output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return ``output`` if set, otherwise a new path in shared scratch space."""
    return output or scratch_folder(spark, purpose).path
