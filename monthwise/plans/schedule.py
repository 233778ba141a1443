"""Daily job that publishes each month once enough of its data has loaded, then keeps it current."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.metrics.loads import (
    DATE_COLUMN_BY_TABLE,
    FINAL_SHARE,
    FIRST_SHARE,
    publish_readiness,
)
from monthwise.period import Period
from monthwise.plans.publishing import Reports
from monthwise.plans.refresh import TrackedCard, refresh_reports
from monthwise.sources.tables import literal_table

_SCHEMA = "report_month string, decision string, cards_published int, cards_written int"


def publish_due(
    reports: Reports,
    tables: Mapping[str, DataFrame],
    cards: Sequence[TrackedCard],
    first: Period,
    day: date,
    shares: Sequence[float] = (FIRST_SHARE, FINAL_SHARE),
) -> DataFrame:
    """Publish months from ``first`` onward that are ready on ``day``, and refresh published ones.

    Readiness is decided by ``publish_readiness`` over the tables that have load timestamps. Returns
    one row per month with data: the decision, the number of cards now published, and the number
    written by this call. Final months, and months published manually before they were ready, are
    also refreshed. The job is idempotent: rerunning it without new rows writes nothing.
    """
    timestamped_tables = {
        name: df for name, df in tables.items() if name in DATE_COLUMN_BY_TABLE
    }
    if not timestamped_tables:
        raise ValueError("deciding which months are due needs a table with load times")
    readiness = publish_readiness(timestamped_tables, day, *shares)
    in_range = readiness.filter(F.col("month").between(first.key, Period.of(day).key))
    decisions = dict(in_range.select("month", "decision").distinct().collect())
    due_months = [
        Period.parse(month)
        for month, decision in decisions.items()
        if decision != "wait"
    ]
    written_counts = Counter(
        month.key for month, _ in refresh_reports(reports, tables, cards, due_months)
    )
    card_names = {card.name for card in cards}
    published_counts = {
        month: len(card_names & edition.notes["outputs"].keys())
        for month, edition in reports.editions().items()
    }
    rows = [
        (key, decision, published_counts.get(key, 0), written_counts[key])
        for key, decision in decisions.items()
    ]
    return literal_table(reports.spark, rows, _SCHEMA).orderBy("report_month")
