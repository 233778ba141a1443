"""Card definitions and publishing jobs for the monthly report."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.metrics.attribution import monthly_funnel
from monthwise.metrics.business import (
    daily_transactions,
    monthly_revenue_mom,
    monthly_top_categories,
)
from monthwise.metrics.campaigns import GROUP_COLUMNS, monthly_campaign_trends
from monthwise.metrics.doubts import doubt_themes
from monthwise.metrics.experience import monthly_nps, monthly_tickets_by_reason
from monthwise.metrics.loads import DATE_COLUMN_BY_TABLE
from monthwise.metrics.responses import CleanedResponses, cleaned_once
from monthwise.metrics.surveys import (
    awareness,
    ces_trend,
    response_time,
    survey_coverage,
)
from monthwise.operators.presentation import union_tables
from monthwise.period import TREND_MONTHS, DateRange, Period
from monthwise.plans.clean_store import CleanResponseStore
from monthwise.plans.custom import make_sql_metric
from monthwise.plans.deduplicated import get_deduplicated_reports, publish_deduplicated
from monthwise.plans.layout import CardDefinition, publish_cards
from monthwise.plans.publishing import Reports
from monthwise.plans.refresh import (
    TrackedCard,
    prepare_single_pass,
    prepare_per_month,
    refresh_reports,
    restatement_summary,
)
from monthwise.plans.report import Card, publish_report
from monthwise.queries import business, campaigns, doubts, experience, surveys
from monthwise.queries.settings import (
    AWARENESS_SURVEY,
    REPORT_MONTH,
    THEMES,
    resolve_output_folder,
)
from monthwise.sources.tables import read_table, read_tables, read_tables_by_name


def _categories_by_month(
    spark: SparkSession, source: str, periods: Sequence[Period]
) -> DataFrame:
    payments = read_table(spark, source, business.PAYMENTS)
    return monthly_top_categories(payments, DateRange.covering(periods))


def _funnel_by_month(
    spark: SparkSession, source: str, periods: Sequence[Period]
) -> DataFrame:
    tables = read_tables(spark, source, "message_events", "campaigns", "page_tracks")
    return monthly_funnel(*tables, DateRange.covering(periods))


def _tickets_by_month(
    spark: SparkSession, source: str, periods: Sequence[Period]
) -> DataFrame:
    tickets = read_table(spark, source, experience.TICKETS)
    return monthly_tickets_by_reason(tickets, DateRange.covering(periods))


def _nps_by_month(
    spark: SparkSession, source: str, periods: Sequence[Period]
) -> DataFrame:
    return monthly_nps(read_table(spark, source, experience.SCORES), periods)


def _get_cleaned_responses(
    responses: DataFrame, specs: DataFrame, days: DateRange
) -> tuple[CleanedResponses, DataFrame]:
    return cleaned_once(responses.drop("response_id", "coded_theme"), days), specs


def _read_recent_responses(
    spark: SparkSession, source: str, period: Period
) -> tuple[CleanedResponses, DataFrame]:
    """Return the valid responses in the trend window, along with the survey specs."""
    return _get_cleaned_responses(
        *surveys.survey_tables(spark, source), period.whole_months(TREND_MONTHS)
    )


def survey_card(
    name: str,
    metric: Callable[..., DataFrame],
    charted: bool = False,
    **options: object,
) -> Card:
    """Build a card from ``metric(responses, specs, period)``. All survey cards share one scan."""

    def compute_metric(
        spark: SparkSession, source: str, period: Period, tables: tuple
    ) -> DataFrame:
        return metric(*tables, period, **options)

    return Card(name, "product", compute_metric, charted, shared=_read_recent_responses)


CARDS = (
    Card("revenue_mom", "business", business.revenue_mom),
    Card(
        "top_categories",
        "business",
        business.top_categories,
        by_month=_categories_by_month,
    ),
    survey_card("ces_trend", ces_trend, charted=True),
    survey_card("response_time", response_time, charted=True),
    survey_card("doubt_themes", doubt_themes, themes=THEMES),
    survey_card("awareness", awareness, charted=True, survey=AWARENESS_SURVEY),
    Card(
        "campaign_funnel",
        "product",
        campaigns.campaign_funnel,
        by_month=_funnel_by_month,
    ),
    Card("campaign_trend", "product", campaigns.campaign_trend),
    Card(
        "tickets_by_reason",
        "cx",
        experience.tickets_by_reason,
        by_month=_tickets_by_month,
    ),
    Card("nps", "cx", experience.nps, by_month=_nps_by_month),
)

# Published only when requested by name.
OPTIONAL_CARDS = (
    survey_card("survey_coverage", survey_coverage),
    Card("doubt_themes_by_model", "product", doubts.doubt_themes_by_model),
)


def _adapt_monthly_metric(metric: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Adapt a date-range metric with a ``month`` column for use in a ``TrackedCard``."""

    def compute_by_month(*args: object) -> DataFrame:
        *tables, periods = args
        df = metric(*tables, DateRange.covering(periods))
        return df.withColumnRenamed("month", "report_month")

    return compute_by_month


def tracked_survey_card(
    name: str,
    metric: Callable[..., DataFrame],
    window_months: int = 1,
    charted: bool = False,
    **options: object,
) -> TrackedCard:
    """Build a refreshable ``survey_card`` that reads ``window_months`` months, including its own."""
    return TrackedCard(
        name,
        "product",
        ("survey_responses", "survey_specs"),
        prepare_per_month(partial(metric, **options)),
        total="responses",
        window=methodcaller("whole_months", window_months),
        charted=charted,
        shared=_get_cleaned_responses,
    )


# The report's cards, configured for incremental refresh.
TRACKED_CARDS = (
    TrackedCard(
        "revenue_mom",
        "business",
        (business.PAYMENTS,),
        prepare_single_pass(monthly_revenue_mom, "period"),
        total="transactions",
        window=methodcaller("whole_months", 2),
    ),
    TrackedCard(
        "top_categories",
        "business",
        (business.PAYMENTS,),
        prepare_single_pass(_adapt_monthly_metric(monthly_top_categories), "rank_no"),
        total="transactions",
    ),
    tracked_survey_card("ces_trend", ces_trend, TREND_MONTHS, charted=True),
    tracked_survey_card("response_time", response_time, charted=True),
    tracked_survey_card("doubt_themes", doubt_themes, themes=THEMES),
    tracked_survey_card("awareness", awareness, charted=True, survey=AWARENESS_SURVEY),
    TrackedCard(
        "campaign_funnel",
        "product",
        ("message_events", "campaigns", "page_tracks"),
        prepare_single_pass(_adapt_monthly_metric(monthly_funnel), *GROUP_COLUMNS),
        total="sent",
    ),
    TrackedCard(
        "campaign_trend",
        "product",
        ("message_events", "campaigns"),
        prepare_single_pass(monthly_campaign_trends, "month", "country", "channel"),
        total="sent",
        window=methodcaller("trailing_months", TREND_MONTHS),
    ),
    TrackedCard(
        "tickets_by_reason",
        "cx",
        (experience.TICKETS,),
        prepare_single_pass(
            _adapt_monthly_metric(monthly_tickets_by_reason), "rank_no"
        ),
        total="tickets",
    ),
    TrackedCard(
        "nps",
        "cx",
        (experience.SCORES,),
        prepare_single_pass(
            _adapt_monthly_metric(lambda df, days: monthly_nps(df, days.months)),
            "responses",
        ),
        total="responses",
    ),
)

# Cards whose source rows have load timestamps and whose total covers all rows, not just the top N.
HEADLINE_CARDS = tuple(
    card
    for card in TRACKED_CARDS
    if card.tables[0] in DATE_COLUMN_BY_TABLE and card.name != "top_categories"
)

# The (label, count, value) columns of each card in the deduplicated report's summary.
_HEADLINE_COLUMNS = {
    "revenue_mom": ("period", "transactions", "revenue"),
    "top_categories": ("category", "transactions", "revenue"),
    "tickets_by_reason": ("reason", "tickets", "avg_resolution_hours"),
    "nps": (None, "responses", "nps"),
    "response_time": ("survey", "responses", "mean_min"),
    "awareness": ("answer", "responses", "pct_total"),
}

# Custom analyst SQL. The dates are parameterized, so it works for any month.
DAYS_OF_THE_MONTH = """
SELECT date(created_at) AS day, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS amount
FROM IDENTIFIER(:namespace || '.payment_transactions')
WHERE date(created_at) >= :start_date AND date(created_at) <= :end_date
GROUP BY day ORDER BY day
"""


def _effort_blocks(
    spark: SparkSession, source: str, period: Period
) -> list[tuple[str, DataFrame]]:
    """Return a (survey, effort trend) block for each configured survey."""
    cards = surveys.effort_cards(spark, source, period)
    card_keys = sorted(cards.select("card_no", "survey").distinct().collect())
    sorted_cards = cards.orderBy("month")
    return [
        (
            survey,
            sorted_cards.filter(F.col("card_no") == card_no).drop(
                "card_no", "survey", "month"
            ),
        )
        for card_no, survey in card_keys
    ]


def _mean_minutes(spark: SparkSession, source: str, period: Period) -> DataFrame:
    return surveys.response_time(spark, source, period).select(
        "survey", "responses", "mean_min"
    )


# Card definitions for the product team's custom report.
TEAM_REPORT = (
    CardDefinition("Themes", "product", doubts.model_themes_card, order=3),
    CardDefinition("Effort", "product", _effort_blocks, order=1, chart="line"),
    CardDefinition(
        "Minutes", "product", _mean_minutes, order=3, chart="bar_horizontal"
    ),
    CardDefinition(
        "Days", "business", make_sql_metric(DAYS_OF_THE_MONTH, [business.PAYMENTS])
    ),
)


def with_clean_store(cards: Sequence[Card], path: str) -> list[Card]:
    """Return ``cards`` with the survey cards set to read from the clean store at ``path``."""

    def read_from_store(
        spark: SparkSession, source: str, _: Period
    ) -> tuple[CleanedResponses, DataFrame]:
        return CleanResponseStore(spark, path).responses, read_table(
            spark, source, "survey_specs"
        )

    return [
        replace(c, shared=read_from_store) if c.shared is _read_recent_responses else c
        for c in cards
    ]


def select_cards(names: Sequence[str]) -> list[Card]:
    """Select default and optional cards by name, preserving report order."""
    cards = (*CARDS, *OPTIONAL_CARDS)
    if unknown_names := set(names) - {card.name for card in cards}:
        raise ValueError(
            f"the report has no card named {', '.join(sorted(unknown_names))}"
        )
    return [card for card in cards if card.name in names]


def period_report_run(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Publish all of a month's cards, and list what was published."""
    report_store = Reports(spark, resolve_output_folder(spark, output, "reports"))
    return publish_report(report_store, source, period, CARDS)


def period_report_rerun(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Publish daily metrics as of two days into the month, then rerun the month on the full data.

    The initial run also publishes the previous month, which stays unchanged because a rerun
    overwrites only its own month.
    """
    payments = read_table(spark, source, business.PAYMENTS)
    report_store = Reports(spark, resolve_output_folder(spark, output, "daily-figures"))
    early_payments = payments.filter(
        F.col("loaded_at") < period.start + timedelta(days=2)
    )
    for df, month in (
        (early_payments, period.previous),
        (early_payments, period),
        (payments, period),
    ):
        daily_metrics = daily_transactions(df, month).withColumnRenamed(
            "amount", "revenue"
        )
        report_store.publish(month, {"daily_figures": daily_metrics})
    return report_store.history("daily_figures")


def period_report_refresh(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Publish six months as of month end, then republish the cards affected by late-arriving rows.

    Return a summary of how much each card was restated.
    """
    report_store = Reports(spark, resolve_output_folder(spark, output, "reports"))
    tables = read_tables_by_name(spark, source, *DATE_COLUMN_BY_TABLE, "campaigns")
    is_on_time = F.col("loaded_at") < period.end + timedelta(days=1)
    month_end_tables = tables | {
        name: tables[name].filter(is_on_time) for name in DATE_COLUMN_BY_TABLE
    }
    refresh_reports(
        report_store,
        month_end_tables,
        HEADLINE_CARDS,
        period.whole_months(TREND_MONTHS).months,
    )
    refresh_reports(report_store, tables, HEADLINE_CARDS)
    return restatement_summary(report_store, HEADLINE_CARDS)


def period_report_deduplicated(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Publish the month's cards from deduplicated data and return their headline metrics."""
    base_store = Reports(spark, resolve_output_folder(spark, output, "reports"))
    names = *DATE_COLUMN_BY_TABLE, "campaigns", "survey_responses", "survey_specs"
    publish_deduplicated(
        base_store, read_tables_by_name(spark, source, *names), period, CARDS
    )

    def read_headlines(
        metric: str, label_col: str | None, count_col: str, value_col: str
    ) -> DataFrame:
        card = get_deduplicated_reports(base_store).read(period, metric)
        return card.select(
            F.lit(metric).alias("metric"),
            (F.col(label_col) if label_col else F.lit(None)).alias("label"),
            F.col(count_col).alias("item_count"),
            F.col(value_col).cast("double").alias("value"),
        )

    return union_tables(
        [
            read_headlines(metric, *columns)
            for metric, columns in _HEADLINE_COLUMNS.items()
        ]
    )


def period_report_from_cards(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    output: str | None = None,
    definitions: Sequence[CardDefinition] = TEAM_REPORT,
) -> DataFrame:
    """Publish the month's report from a team's custom SQL, metric and chart definitions."""
    report_store = Reports(spark, resolve_output_folder(spark, output, "team-report"))
    return publish_cards(report_store, source, period, definitions).drop(
        "chart", "error_text"
    )
