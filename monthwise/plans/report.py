"""Publish one month's report, or backfill a range of past months."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.operators.presentation import union_tables
from monthwise.period import Period
from monthwise.plans.custom import Metric, run_metric
from monthwise.plans.publishing import Draft, Reports
from monthwise.runtime.concurrency import parallel_map
from monthwise.runtime.folders import materialize
from monthwise.sources.stored import begin_version, current_version, commit_version
from monthwise.sources.tables import Source, literal_table

log = logging.getLogger(__name__)

# Months a backfill computes per scan of the tables; an interruption loses at most one pass.
MONTHS_PER_PASS = 6

CONTENTS = "contents"
_CONTENTS_SCHEMA = "card_no int, section string, metric string, status string, row_count bigint, error_text string"


@dataclass(frozen=True)
class Card:
    """One metric of a report.

    A ``charted`` card is also written as JSON records. ``by_month``, if given, computes the metric
    for many months in one pass, with the first day of each in a ``month`` column. A ``shared``
    function is called once per month for all cards that use it, and its result is passed to their
    metrics as an extra argument.
    """

    name: str
    section: str
    metric: Metric
    charted: bool = False
    by_month: Callable[[SparkSession, str, Sequence[Period]], DataFrame] | None = None
    shared: Callable[[SparkSession, str, Period], object] | None = None


class _MonthContext:
    """Thread-safe context for computing one month's cards that prepares each shared input once."""

    def __init__(self, spark: SparkSession, source: str, period: Period) -> None:
        self._arguments = (spark, source, period)
        self._prepared: dict[Callable, object] = {}
        self._lock = threading.Lock()

    def rows(self, card: Card) -> DataFrame:
        if card.shared is None:
            return run_metric(*self._arguments, card.metric)
        with self._lock:
            if card.shared not in self._prepared:
                self._prepared[card.shared] = card.shared(*self._arguments)
        shared_input = self._prepared[card.shared]
        return run_metric(
            *self._arguments, lambda *args: card.metric(*args, shared_input)
        )


def publish_report(
    reports: Reports,
    source: Source,
    period: Period,
    cards: Sequence[Card],
    **appendices: DataFrame,
) -> DataFrame:
    """Compute and publish a month's cards, refresh the index, and return the table of contents.

    A failed card is listed with its error and does not block the others. Any ``appendices`` are
    stored with the cards but omitted from the table of contents.
    """
    spark = reports.spark
    draft = reports.draft(period)
    context = _MonthContext(spark, source, period)

    def try_write_card(card: Card) -> tuple[str, int | None, str | None]:
        try:
            df = context.rows(card)
            return "ok", draft.write(card.name, df, charted=card.charted).count(), None
        except Exception as error:
            log.exception("%s failed for %s", card.name, period.key)
            return "error", None, f"{type(error).__name__}: {error}"

    contents = [
        (card_no, card.section, card.name, *outcome)
        for card_no, (card, outcome) in enumerate(
            zip(cards, parallel_map(spark, try_write_card, cards)), 1
        )
    ]
    for name, df in appendices.items():
        draft.write(name, df)
    draft.write(
        CONTENTS, literal_table(spark, contents, _CONTENTS_SCHEMA).orderBy("card_no")
    )
    draft.finish()
    reports.refresh_index()
    return reports.read(period, CONTENTS).select(
        F.lit(period.key).alias("report_month"), "*"
    )


def upsert_contents(
    reports: Reports,
    period: Period,
    draft: Draft,
    cards: Sequence[tuple[str, str, int]],
) -> None:
    """Upsert ``(section, name, row_count)`` entries into a revised edition's table of contents."""
    existing_rows = (
        reports.read(period, CONTENTS).collect() if CONTENTS in draft else []
    )
    entries = {
        row.metric: row[1:]
        for row in sorted(existing_rows, key=lambda row: row.card_no)
    }
    entries |= {
        name: (section, name, "ok", n_rows, None) for section, name, n_rows in cards
    }
    contents = [
        (card_no, *entry) for card_no, entry in enumerate(entries.values(), start=1)
    ]
    draft.write(
        CONTENTS, literal_table(reports.spark, contents, _CONTENTS_SCHEMA).coalesce(1)
    )


def add_card(
    reports: Reports, period: Period, section: str, name: str, df: DataFrame
) -> DataFrame:
    """Add or replace one card in a month's report, and return the stored DataFrame."""
    draft = reports.revise(period)
    stored_df = draft.write(name, df)
    upsert_contents(reports, period, draft, [(section, name, stored_df.count())])
    draft.finish()
    reports.refresh_index()
    return stored_df


def _record_run(reports: Reports, first: Period, last: Period) -> int:
    """Record the start of a backfill and return its run number."""
    runs_dir = reports.root / "backfills"
    last_run = current_version(runs_dir)
    run_no = last_run.notes["run_no"] + 1 if last_run else 1
    commit_version(
        begin_version(runs_dir), run_no=run_no, first=first.key, last=last.key
    )
    return run_no


def _publish_months(
    reports: Reports,
    source: str,
    months: Sequence[Period],
    cards: Sequence[Card],
    run_no: int,
) -> None:
    spark = reports.spark

    def compute_all_months(card: Card) -> DataFrame | None:
        return (
            materialize(card.by_month(spark, source, months)) if card.by_month else None
        )

    precomputed = dict(zip(cards, parallel_map(spark, compute_all_months, cards)))

    def write_card(
        draft: Draft, period: Period, context: _MonthContext, card: Card
    ) -> None:
        if card.by_month:
            df = precomputed[card].filter(F.col("month") == period.start).drop("month")
        else:
            df = context.rows(card)
        draft.write(card.name, df, charted=card.charted)

    for period in months:
        draft = reports.draft(period)
        parallel_map(
            spark,
            partial(write_card, draft, period, _MonthContext(spark, source, period)),
            cards,
        )
        draft.finish(run_no=run_no)


def backfill(
    reports: Reports, source: str, first: Period, last: Period, cards: Sequence[Card]
) -> list[Period]:
    """Publish the months in a range that are missing any of the cards, and return those months.

    A month is complete only once all its cards are stored, so rerunning the same call after an
    interruption or failure resumes where it left off.
    """
    months = first.through(last)
    editions = reports.editions()

    def is_complete(period: Period) -> bool:
        edition = editions.get(period.key)
        return edition is not None and all(
            card.name in edition.notes["outputs"] for card in cards
        )

    pending = [period for period in months if not is_complete(period)]
    run_no = _record_run(reports, first, last)
    for batch in batched(pending, MONTHS_PER_PASS):
        _publish_months(reports, source, batch, cards, run_no)
    reports.refresh_index()
    return pending


def summarize_stored_cards(
    reports: Reports, total_cols: Mapping[str, str]
) -> DataFrame:
    """Return the row count, column total and run number for each stored month and card.

    ``total_cols`` maps each card name to the column to sum.
    """
    published = literal_table(
        reports.spark,
        [
            (month, name, edition.notes.get("run_no"))
            for month, edition in reports.editions().items()
            for name in total_cols.keys() & edition.notes["outputs"].keys()
        ],
        "report_month string, metric string, run_no int",
    )
    value_dfs = [
        reports.history(name).select(
            "report_month", F.lit(name).alias("metric"), F.col(column).alias("value")
        )
        for name, column in total_cols.items()
    ]
    keys = ["report_month", "metric"]
    totals = (
        union_tables(value_dfs)
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"), F.sum("value").alias("total"))
    )
    summary = published.join(totals, keys, "left").fillna(0, ["row_count", "total"])
    return summary.select(*keys, "row_count", "total", "run_no")
