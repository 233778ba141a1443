"""Incrementally refresh published cards with late-arriving data.

A report root stores a watermark for each card and table, recording how much of the table the card
has processed. A refresh reads only rows past the watermarks to find the affected dates. It then
republishes the cards whose window includes one of those dates, and logs the changes. Editing a
manually maintained lookup table, such as campaigns, invalidates all months of the cards using it.

Watermarks advance only after every month is done, so the refresh after an interruption repeats the
work and misses nothing. Loads must become visible atomically and in ``loaded_at`` order; survey
responses in ``row_seq`` order.

Watermarks cannot detect rows that were updated, deleted or loaded out of order. With ``verify``, a
refresh also scans the published windows in full and compares each window's digest with the one
stored with its card.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.operators.presentation import row_to_json, union_tables
from monthwise.period import DateRange, Period
from monthwise.plans.arrivals import FEEDS, TableChanges, detect_changes
from monthwise.plans.publishing import Reports, resolve_output_edition
from monthwise.plans.report import upsert_contents
from monthwise.runtime.concurrency import parallel_map
from monthwise.runtime.folders import materialize
from monthwise.sources.stored import (
    Version,
    begin_version,
    current_version,
    commit_version,
)
from monthwise.sources.tables import literal_table

_RUNS, _LOG = "refreshes", "restated_in_"
_LOG_SCHEMA = (
    "report_month string, metric string, run_no int, version string, record string, "
    "is_changed boolean"
)

CardByMonth = Callable[[Period], DataFrame]


@dataclass(frozen=True)
class TrackedCard:
    """A card with declared dependencies: the rows of its ``tables`` within its ``window``.

    ``prepare`` takes those tables and a list of months, and returns a function mapping each month
    to its DataFrame; see ``prepare_single_pass`` and ``prepare_per_month``. A ``shared`` function
    is called once for all cards that use it, with their tables and required date range, and its
    result replaces their input tables. ``total`` names the column summed to measure a restatement.
    A ``charted`` card is also written as JSON records.
    """

    name: str
    section: str
    tables: tuple[str, ...]
    prepare: Callable[..., CardByMonth]
    total: str
    window: Callable[[Period], DateRange] = attrgetter("days")
    charted: bool = False
    shared: Callable[..., tuple] | None = None


def prepare_single_pass(
    metric: Callable[..., DataFrame], *sort_cols: str
) -> Callable[..., CardByMonth]:
    """Prepare a card from a multi-month metric whose ``report_month`` is each month's first day."""

    def prepare(*args: object) -> CardByMonth:
        df = materialize(metric(*args))
        month = F.col("report_month")
        return (
            lambda period: df.filter(month == period.start)
            .drop(month)
            .orderBy(*sort_cols)
        )

    return prepare


def prepare_per_month(metric: Callable[..., DataFrame]) -> Callable[..., CardByMonth]:
    """Prepare a card from a metric that takes the card's tables and a single month."""

    def prepare(*args: object) -> CardByMonth:
        *tables, _ = args
        return partial(metric, *tables)

    return prepare


@dataclass(frozen=True)
class StaleCard:
    """One month of a stale card, with its window's ``new_rows`` count and ``edited`` lookup tables.

    Verification adds the window's per-table ``digests`` and the ``unconfirmed`` tables: those whose
    rows in the window changed since the card was written, or that have no stored digest.
    """

    period: Period
    card: TrackedCard
    new_rows: int
    edited: tuple[str, ...]
    digests: Mapping[str, str]
    unconfirmed: tuple[str, ...]


def _get_published_editions(reports: Reports) -> dict[Period, Version]:
    editions = reports.editions().items()
    return {
        Period.parse(key): edition
        for key, edition in editions
        if "01" <= key[5:] <= "12"
    }


def _group_stale_cards(
    stale: Sequence[StaleCard], key: Callable
) -> dict[Hashable, list[StaleCard]]:
    groups: dict[Hashable, list[StaleCard]] = {}
    for item in stale:
        groups.setdefault(key(item), []).append(item)
    return groups


def _to_json_records(df: DataFrame, *extra_cols: Column, **labels: object) -> DataFrame:
    label_cols = [F.lit(value).alias(name) for name, value in labels.items()]
    return df.select(*label_cols, row_to_json(df).alias("record"), *extra_cols)


def _filter_changed_cards(versions: DataFrame) -> DataFrame:
    """Flag rows found in only one version, and keep all old and new rows of the affected cards."""
    record_window = Window.partitionBy("metric", "record")
    is_changed = F.min("version").over(record_window) == F.max("version").over(
        record_window
    )
    flagged = versions.withColumn("is_changed", is_changed)
    return flagged.join(
        flagged.filter("is_changed").select("metric").distinct(), "metric", "semi"
    )


class _RefreshRun:
    """A single refresh: detects changes since the last run and republishes the affected cards."""

    def __init__(self, reports: Reports, tables: Mapping[str, DataFrame]) -> None:
        last_run = current_version(reports.root / _RUNS)
        self.reports = reports
        self.tables = tables
        self.editions = _get_published_editions(reports)
        self.run_no = last_run.notes["run_no"] + 1 if last_run else 1
        self.old_marks = last_run.notes["marks"] if last_run else {}
        self.marks = dict(self.old_marks)

    def is_published(self, period: Period, card: TrackedCard) -> bool:
        return (
            period in self.editions
            and card.name in self.editions[period].notes["outputs"]
        )

    def _stored_digests(self, period: Period, card: TrackedCard) -> Mapping[str, str]:
        """Return the card's stored input digests. A rewrite by any other job invalidates them."""
        if not self.is_published(period, card):
            return {}
        edition = self.editions[period]
        by_folder = (
            edition.notes.get("tracked", {}).get(card.name, {}).get("digests", {})
        )
        return by_folder.get(resolve_output_edition(edition, card.name), {})

    def _digests(
        self, candidates: Sequence[tuple[Period, TrackedCard]], date_range: DateRange
    ) -> list[dict[str, str]]:
        """Digest each card's window up to the new watermarks, scanning each feed table once."""

        def scan_keys(card: TrackedCard) -> list[tuple[str, str | None]]:
            return [key for key in self.marks[card.name].items() if key[0] in FEEDS]

        def scan(key: tuple[str, str | None]) -> Contents:
            table, watermark = key
            return FEEDS[table].contents(self.tables[table], watermark, date_range)

        unique_keys = list({key for _, card in candidates for key in scan_keys(card)})
        contents = dict(
            zip(unique_keys, parallel_map(self.reports.spark, scan, unique_keys))
        )
        return [
            {
                table: contents[table, watermark].digest(card.window(period))
                for table, watermark in scan_keys(card)
            }
            for period, card in candidates
        ]

    def find_stale(
        self, cards: Sequence[TrackedCard], add_months: Sequence[Period], verify: bool
    ) -> list[StaleCard]:
        """Find stale cards and compute new watermarks from one scan of each table's new rows."""
        candidates = [
            (period, card)
            for period in sorted({*self.editions, *add_months})
            for card in cards
            if period in add_months or self.is_published(period, card)
        ]
        if not candidates:
            return []

        def scan_keys(card: TrackedCard) -> list[tuple[str, str | None]]:
            watermarks = self.old_marks.get(card.name, {})
            return [(table, watermarks.get(table)) for table in card.tables]

        def scan(key: tuple[str, str | None]) -> TableChanges:
            table, watermark = key
            return detect_changes(table, self.tables[table], watermark, date_range)

        date_range = DateRange.covering_all(
            [card.window(period) for period, card in candidates]
        )
        unique_keys = list({key for _, card in candidates for key in scan_keys(card)})
        stale = []
        changes = dict(
            zip(unique_keys, parallel_map(self.reports.spark, scan, unique_keys))
        )
        for _, card in candidates:
            self.marks[card.name] = {
                table: changes[table, old].mark for table, old in scan_keys(card)
            }
        all_digests = (
            self._digests(candidates, date_range) if verify else [{}] * len(candidates)
        )
        for (period, card), digests in zip(candidates, all_digests):
            watermarks, stored_digests = self.marks[card.name], self._stored_digests(
                period, card
            )
            new_rows = sum(
                changes[key].within(card.window(period)) for key in scan_keys(card)
            )
            edited = [
                table
                for table, old in scan_keys(card)
                if table not in FEEDS and watermarks[table] != old
            ]
            unconfirmed = tuple(
                table
                for table in digests
                if digests[table] != stored_digests.get(table)
            )
            if new_rows or edited or unconfirmed or not self.is_published(period, card):
                stale.append(
                    StaleCard(
                        period, card, new_rows, tuple(edited), digests, unconfirmed
                    )
                )
        return stale

    def _prepare_together(self, stale: Sequence[StaleCard]) -> dict[str, CardByMonth]:
        """Prepare cards with the same input in one pass over their windows, up to the watermarks."""
        first_card = stale[0].card
        windows = [item.card.window(item.period) for item in stale]

        def filter_input(name: str) -> DataFrame:
            df = self.tables[name]
            feed = FEEDS.get(name)
            watermark = self.marks[first_card.name][name]
            return df.filter(feed.up_to(watermark) & feed.near(windows)) if feed else df

        tables = [filter_input(name) for name in first_card.tables]
        if first_card.shared:
            tables = first_card.shared(*tables, DateRange.covering_all(windows))
        return {
            card.name: card.prepare(*tables, [item.period for item in stale_months])
            for card, stale_months in _group_stale_cards(
                stale, attrgetter("card")
            ).items()
        }

    def prepare(self, stale: Sequence[StaleCard]) -> Mapping[str, CardByMonth]:
        """Prepare the stale cards, keyed by name. Cards with no shared input run in parallel."""

        def input_key(item: StaleCard) -> Hashable:
            return (
                item.card.shared or item.card.name,
                *self.marks[item.card.name].items(),
            )

        groups = _group_stale_cards(stale, input_key).values()
        return ChainMap(
            *parallel_map(self.reports.spark, self._prepare_together, groups)
        )

    def republish(
        self, stale: Sequence[StaleCard], prepared: Mapping[str, CardByMonth]
    ) -> None:
        """Republish one month's stale cards, committing them atomically with their change log."""
        period = stale[0].period
        draft = self.reports.revise(period)
        versions = []
        entries = []
        tracked = dict(draft.notes.get("tracked", {}))
        for item in stale:
            card = item.card
            stored_df = draft.write(
                card.name, prepared[card.name](period), charted=card.charted
            )
            entries.append((card.section, card.name, stored_df.count()))
            first_edition = draft.folder.name
            if self.is_published(period, card):
                first_edition = resolve_output_edition(self.editions[period], card.name)
                by_version = {
                    "old": self.reports.read(period, card.name),
                    "new": stored_df,
                }
                labels = {"metric": card.name, "run_no": self.run_no}
                versions += [
                    _to_json_records(df, **labels, version=version)
                    for version, df in by_version.items()
                ]
            digests = {draft.folder.name: item.digests}
            updates = {
                "run_no": self.run_no,
                "new_rows": item.new_rows,
                "digests": digests,
            }
            tracked[card.name] = (
                {"first": first_edition} | tracked.get(card.name, {}) | updates
            )
        if versions:
            draft.write(
                _LOG + draft.folder.name, _filter_changed_cards(union_tables(versions))
            )
        upsert_contents(self.reports, period, draft, entries)
        draft.finish(tracked=tracked)


def find_stale_cards(
    reports: Reports,
    tables: Mapping[str, DataFrame],
    cards: Sequence[TrackedCard],
    *,
    verify: bool = False,
) -> list[StaleCard]:
    """Dry-run a refresh: return the cards it would republish and why, oldest month first."""
    return _RefreshRun(reports, tables).find_stale(cards, (), verify)


def refresh_reports(
    reports: Reports,
    tables: Mapping[str, DataFrame],
    cards: Sequence[TrackedCard],
    add_months: Sequence[Period] = (),
    *,
    verify: bool = False,
) -> list[tuple[Period, str]]:
    """Republish the given cards in every month where new rows or edits have made them stale.

    Cards missing from ``add_months`` are published for the first time. All other outputs keep their
    files. Without watermarks, as on a root's first refresh, every row counts as new and every
    lookup table as edited. Returns the month and name of each card written.

    With ``verify``, cards whose earlier rows were updated or deleted are also republished. Cards
    last written without ``verify`` are republished once, because their input at the time is unknown.
    """
    run = _RefreshRun(reports, tables)
    stale = run.find_stale(cards, add_months, verify)
    republish = partial(run.republish, prepared=run.prepare(stale))
    parallel_map(
        reports.spark,
        republish,
        _group_stale_cards(stale, attrgetter("period")).values(),
    )
    if stale:
        reports.refresh_index()
    if stale or run.marks != run.old_marks:
        commit_version(
            begin_version(reports.root / _RUNS), run_no=run.run_no, marks=run.marks
        )
    return [(item.period, item.card.name) for item in stale]


def read_restatements(reports: Reports) -> DataFrame:
    """Read all refresh logs: the ``old`` and ``new`` rows of each changed card, as JSON."""
    logs = [
        reports.read(period, name).withColumn("report_month", F.lit(period.key))
        for period, edition in _get_published_editions(reports).items()
        for name in edition.notes["outputs"]
        if name.startswith(_LOG)
    ]
    return union_tables([literal_table(reports.spark, [], _LOG_SCHEMA), *logs])


def restatement_summary(reports: Reports, cards: Sequence[TrackedCard]) -> DataFrame:
    """Compare the current version of each tracked card with its first version.

    ``run_no`` is the refresh that last wrote the card, and ``new_rows`` counts the input rows that
    triggered it (0 for a first version). ``changed_rows`` counts rows absent from the first version.
    """
    keys = ["report_month", "metric"]
    card_rows = []
    versions = []
    for period, edition in _get_published_editions(reports).items():
        for card in cards:
            if (metadata := edition.notes.get("tracked", {}).get(card.name)) is None:
                continue
            was_restated = metadata["first"] != resolve_output_edition(
                edition, card.name
            )
            new_rows = metadata["new_rows"] if was_restated else 0
            card_rows.append((period.key, card.name, new_rows, metadata["run_no"]))
            value = F.col(card.total).cast("long").alias("value")
            labels = dict(zip(keys, (period.key, card.name)))
            for is_first, edition_name in (
                (True, metadata["first"]),
                (False, edition.folder.name),
            ):
                df = reports.read(period, card.name, edition_name)
                versions.append(
                    _to_json_records(df, value, **labels, is_first=is_first)
                )

    key_schema = "report_month string, metric string"
    is_first = F.col("is_first")
    record_schema = f"{key_schema}, is_first boolean, record string, value bigint"
    aggregations = {
        "changed_rows": F.when(~F.bool_or(is_first), F.count("*")),
        "total_before": F.sum(F.when(is_first, F.col("value"))),
        "total_after": F.sum(F.when(~is_first, F.col("value"))),
    }
    comparison_df = (
        union_tables([literal_table(reports.spark, [], record_schema), *versions])
        .groupBy(*keys, "record")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in aggregations])
    )
    cards_df = literal_table(
        reports.spark, card_rows, f"{key_schema}, new_rows bigint, run_no int"
    )
    return cards_df.join(comparison_df, keys, "left").fillna(0, list(aggregations))
