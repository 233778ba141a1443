"""Test card refreshes for late-arriving data, and scheduled, deduplicated and custom publishing."""

import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from monthwise import Period
from monthwise.cli import main
from monthwise.plans.arrivals import compute_content_digest
from monthwise.plans.deduplicated import (
    DROPPED_ROWS,
    get_deduplicated_reports,
    publish_deduplicated,
)
from monthwise.plans.layout import CardDefinition, publish_cards
from monthwise.plans.publishing import Draft, Reports
from monthwise.plans.refresh import (
    refresh_reports,
    restatement_summary,
    read_restatements,
    find_stale_cards,
)
from monthwise.plans.report import add_card, publish_report
from monthwise.plans.schedule import publish_due
from monthwise.queries import reports as report_queries
from monthwise.queries.reports import TRACKED_CARDS, select_cards
from monthwise.queries.reports_sql import CARD_ROWS
from monthwise.sources.tables import literal_table, read_tables_by_name
from tests.support import assert_matches_sql, rows, table

JANUARY, FEBRUARY, MARCH = MONTHS = Period(2026, 1).through(Period(2026, 3))
EARLY = datetime(2026, 4, 1)
LATE = datetime(2026, 4, 1, 0, 0, 0, 1)


@pytest.fixture
def reports(spark, tmp_path):
    return Reports(spark, str(tmp_path))


def get_tracked_cards(*names):
    return [card for card in TRACKED_CARDS if card.name in names]


def make_loaded_tables(spark, late_event_times):
    """Build one payment and NPS response per month, plus late payments at ``late_event_times``."""
    month_starts = [datetime(2026, month.month, 1) for month in MONTHS]
    payments = [{"created_at": start, "loaded_at": EARLY} for start in month_starts]
    payments += [
        {"created_at": event_time, "loaded_at": LATE} for event_time in late_event_times
    ]
    scores = [{"response_date": start} for start in month_starts]
    return {
        "payment_transactions": table(
            spark, "payment_transactions", payments, amount=Decimal(2)
        ),
        "nps_responses": table(
            spark, "nps_responses", scores, score=9, loaded_at=EARLY
        ),
    }


def test_refresh_rewrites_only_cards_with_new_rows(spark, reports, tmp_path):
    def get_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("*")
            if path.is_file()
        }

    def get_card_files():
        card_keys = [(month, card.name) for month in MONTHS for card in cards]
        return {key: reports.read(*key).inputFiles() for key in card_keys}

    cards = get_tracked_cards("revenue_mom", "nps")
    assert (
        len(refresh_reports(reports, make_loaded_tables(spark, []), cards, MONTHS)) == 6
    )
    initial_mtimes = get_mtimes()
    initial_files = get_card_files()

    tables = make_loaded_tables(
        spark, [datetime(2026, 1, 31, 23, 59, 59, 999_999), None, EARLY]
    )
    stale_keys = [(JANUARY, "revenue_mom"), (FEBRUARY, "revenue_mom")]
    assert refresh_reports(reports, tables, cards) == stale_keys
    assert initial_mtimes.items() <= get_mtimes().items()
    assert [
        key for key, paths in get_card_files().items() if paths != initial_files[key]
    ] == stale_keys

    changed_rows = rows(
        read_restatements(reports).filter("is_changed"),
        "report_month",
        "version",
        "record",
    )
    transaction_counts = [
        (*key, json.loads(record)["transactions"]) for *key, record in changed_rows
    ]
    assert transaction_counts == [
        (m.key, *pair) for m in MONTHS[:2] for pair in (("new", 2), ("old", 1))
    ]
    assert read_restatements(reports).count() == 8

    refreshed_mtimes = get_mtimes()
    assert (
        refresh_reports(reports, tables, cards) == []
        and get_mtimes() == refreshed_mtimes
    )


def test_restatements_of_messy_data_match_reference_after_failed_refresh(
    spark, messy, reports, monkeypatch
):
    tables = read_tables_by_name(spark, messy, "support_tickets")
    cards = get_tracked_cards("tickets_by_reason")
    tickets_df = tables["support_tickets"]
    cutoff = datetime(2026, 3, 1)
    original_finish = Draft.finish
    early_df = tickets_df.filter(F.col("loaded_at") < cutoff.date())
    refresh_reports(reports, {"support_tickets": early_df}, cards, MONTHS)
    initial_rows = set(rows(reports.history("tickets_by_reason")))

    def fail_on_february(draft, **notes):
        if FEBRUARY.key in draft.folder.path:
            raise ConnectionError
        original_finish(draft, **notes)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Draft, "finish", fail_on_february)
        refresh_reports(reports, tables, cards)
    assert (FEBRUARY, "tickets_by_reason") in refresh_reports(reports, tables, cards)

    dated_rows = tickets_df.dropna(subset="created_at").collect()
    counts = Counter(
        (f"{row.created_at:%Y-%m}", row.loaded_at >= cutoff) for row in dated_rows
    )
    changed_counts = Counter(
        row[0] for row in set(rows(reports.history("tickets_by_reason"))) - initial_rows
    )
    expected = [
        (
            key,
            "tickets_by_reason",
            late_count,
            2,
            changed_counts[key],
            early_count,
            early_count + late_count,
        )
        for key in (month.key for month in MONTHS)
        for early_count, late_count in [(counts[key, False], counts[key, True])]
    ]
    assert rows(restatement_summary(reports, cards)) == expected


def test_cli_refresh_updates_standard_report(spark, empty, messy, reports, capsys):
    card_names = [card.name for card in TRACKED_CARDS]
    publish_report(reports, empty, MARCH, select_cards(card_names))
    add_card(reports, MARCH, "cx", "numbers", spark.range(3))
    assert main(["refresh", f"--source={messy}", f"--output={reports.root.path}"]) == 0
    assert "2026-03 top_categories" in capsys.readouterr().out

    for (_, name), sql in CARD_ROWS.items():
        if name in card_names:
            assert_matches_sql(reports.read(MARCH, name), sql, messy)
    contents = rows(reports.read(MARCH, "contents"), "card_no", "metric", "row_count")
    row_counts = [
        (name, reports.read(MARCH, name).count()) for name in [*card_names, "numbers"]
    ]
    assert [entry[1:] for entry in contents] == row_counts


def test_survey_cards_refresh_on_new_responses_and_config_changes(
    spark, reports, tmp_path, monkeypatch
):
    def make_tables(start_dates, awareness_column="q2"):
        survey = {"survey": report_queries.AWARENESS_SURVEY}
        responses = [
            {"row_seq": row_seq, "start_date": start}
            for row_seq, start in start_dates.items()
        ]
        defaults = {
            "finished": "true",
            "duration_seconds": "120",
            "q2": "knew it",
            "q3": "did not",
        }
        spec = {
            "sheet_tab": "tab",
            "display_order": 1,
            "awareness_column": awareness_column,
        }
        return {
            "survey_responses": table(
                spark, "survey_responses", responses, **survey, **defaults
            ),
            "survey_specs": table(spark, "survey_specs", [spec], **survey),
        }

    def get_stale_reasons(tables):
        stale_cards = find_stale_cards(reports, tables, cards)
        return [
            (stale.period, stale.card.name, stale.new_rows, stale.edited)
            for stale in stale_cards
        ]

    clean_calls = []
    original_clean = report_queries.cleaned_once
    monkeypatch.setattr(
        report_queries,
        "cleaned_once",
        lambda *args: clean_calls.append(args) or original_clean(*args),
    )
    cards = get_tracked_cards("response_time", "awareness")
    # High-water marks must be compared numerically: as strings, 9 would sort after 10.
    start_dates = {9: "2026-02-01 00:00:00", 10: "2026-03-31 23:59:59"}
    assert (
        len(
            refresh_reports(reports, make_tables(start_dates), cards, [FEBRUARY, MARCH])
        )
        == 4
    )
    assert len(clean_calls) == 1 and get_stale_reasons(make_tables(start_dates)) == []

    cards = get_tracked_cards("awareness")
    start_dates |= {11: "28/02/2026 08:00:00", 12: "2026-02-30 08:00:00", 13: None}
    assert get_stale_reasons(make_tables(start_dates)) == [
        (FEBRUARY, "awareness", 1, ())
    ]
    assert refresh_reports(reports, make_tables(start_dates), cards) == [
        (FEBRUARY, "awareness")
    ]
    chart_files = sorted(tmp_path.glob("2026-02/*/charts/awareness/part-*"))
    assert [json.loads(path.read_text())["responses"] for path in chart_files] == [1, 2]

    edited_tables = make_tables(start_dates, "q3")
    assert get_stale_reasons(edited_tables) == [
        (month, "awareness", 0, ("survey_specs",)) for month in MONTHS[1:]
    ]
    refresh_reports(reports, edited_tables, cards)
    answers = rows(reports.history("awareness"), "report_month", "answer", "responses")
    assert answers == [("2026-02", "did not", 2), ("2026-03", "did not", 1)]
    assert get_stale_reasons(edited_tables) == []


def make_scores(spark, *responses):
    """Build the ``nps_responses`` source from ``(month, score, loaded_at)`` tuples."""
    records = [
        {
            "response_date": datetime(2026, month, 9),
            "score": score,
            "loaded_at": loaded_at,
        }
        for month, score, loaded_at in responses
    ]
    return {"nps_responses": table(spark, "nps_responses", records)}


def test_verify_detects_changes_below_high_water_mark(spark, reports):
    def get_stale_months(*responses, verify=True):
        stale_cards = find_stale_cards(
            reports, make_scores(spark, *responses), cards, verify=verify
        )
        return [stale.period.month for stale in stale_cards]

    cards, (jan_row, feb_row, mar_row) = get_tracked_cards("nps"), [
        (month, 9, LATE) for month in (1, 2, 3)
    ]
    refresh_reports(
        reports,
        make_scores(spark, jan_row, feb_row, mar_row),
        cards,
        MONTHS,
        verify=True,
    )
    assert get_stale_months(mar_row, jan_row, feb_row, (5, 0, EARLY)) == []
    assert get_stale_months(jan_row, mar_row) == [2]
    assert get_stale_months(jan_row, feb_row, mar_row, (1, 9, EARLY)) == [1]
    assert get_stale_months(jan_row, feb_row, mar_row, mar_row, mar_row) == [3]
    assert get_stale_months(jan_row, jan_row, mar_row) == [1, 2]
    assert get_stale_months() == [1, 2, 3] and get_stale_months(verify=False) == []

    corrected_tables = make_scores(spark, jan_row, (2, None, LATE), mar_row)
    assert refresh_reports(reports, corrected_tables, cards, verify=True) == [
        (FEBRUARY, "nps")
    ]
    assert rows(reports.read(FEBRUARY, "nps"), "nps") == [(-100,)]
    assert rows(read_restatements(reports), "report_month") == [("2026-02",)] * 2
    assert refresh_reports(reports, corrected_tables, cards, verify=True) == []


def test_verify_treats_unverified_cards_as_stale(spark, empty, reports, capsys):
    cards = get_tracked_cards("nps")
    tables = make_scores(spark, (3, 9, EARLY))
    refresh_reports(reports, tables, cards, [MARCH], verify=True)
    # This row is inserted and deleted between two verified runs, so both see identical tables.
    refresh_reports(reports, make_scores(spark, (3, 9, EARLY), (3, 0, LATE)), cards)
    assert refresh_reports(reports, tables, cards, verify=True) == [(MARCH, "nps")]
    assert rows(reports.read(MARCH, "nps"), "responses") == [(1,)]

    add_card(reports, MARCH, "cx", "nps", spark.range(1))
    (stale_card,) = find_stale_cards(reports, tables, cards, verify=True)
    assert stale_card.unconfirmed == ("nps_responses",)
    path_args = [f"--source={empty}", f"--output={reports.root.path}"]
    assert (
        main(["stale", *path_args]) == 0
        and main(["stale", *path_args, "--verify"]) == 1
    )
    assert "nps_responses unconfirmed" in capsys.readouterr().out


def test_content_digest_depends_on_values_but_not_row_order(spark):
    datasets = [
        [("a", None), ("b", "c")],
        [("b", "c"), ("a", None)],
        [(None, "a"), ("b", "c")],
    ]
    datasets += [datasets[0] * 2, []]
    digests = [
        compute_content_digest(literal_table(spark, data, "x string, y string"))
        for data in datasets
    ]
    assert digests[0] == digests[1] and len(set(digests)) == 4


def test_month_is_published_on_day_grace_period_ends(spark, reports):
    # January's only response arrived three days after month end, so later months wait three days.
    scores = [
        {"response_date": datetime(2026, 1, 9), "loaded_at": datetime(2026, 2, 3)},
        {"response_date": datetime(2026, 2, 9), "loaded_at": datetime(2026, 2, 9)},
        {"response_date": datetime(2026, 3, 9), "loaded_at": datetime(2026, 3, 9)},
    ]
    tables = {"nps_responses": table(spark, "nps_responses", scores, score=9)}

    def publish_on(day):
        return rows(
            publish_due(
                reports, tables, get_tracked_cards("nps"), FEBRUARY, date(2026, 4, day)
            )
        )

    assert publish_on(2) == [("2026-02", "final", 1, 1), ("2026-03", "wait", 0, 0)]
    assert publish_on(3) == [("2026-02", "final", 1, 0), ("2026-03", "final", 1, 1)]
    published = rows(reports.history("nps"), "report_month", "responses")
    assert published == [("2026-02", 1), ("2026-03", 1)]


def test_cli_publishes_due_months_and_lists_stale_cards(messy, empty, reports, capsys):
    path_args = [f"--source={messy}", f"--output={reports.root.path}"]
    publish_report(reports, empty, MARCH, select_cards(["nps"]))
    assert main(["stale", *path_args]) == 1
    assert "2026-03 nps: " in capsys.readouterr().out
    options = ["--first=2026-02", "--day=2026-06-01", "--cards=nps"]
    assert main(["publish-due", *path_args, *options]) == 0
    assert "2026-02" in reports.editions() and main(["stale", *path_args]) == 0


def test_deduplicated_report_does_not_overwrite_standard_report(spark, reports):
    scores = [{"nps_id": 1, "loaded_at": EARLY}, {"nps_id": 1, "loaded_at": LATE}]
    scores += [{"nps_id": 1, "score": 10, "loaded_at": LATE}]
    responses = [
        {"row_seq": n, "response_id": response_id}
        for n, response_id in enumerate([*"aab", "", "", None])
    ]
    tables = {
        "nps_responses": table(
            spark, "nps_responses", scores, response_date=datetime(2026, 3, 9)
        ),
        "survey_responses": table(spark, "survey_responses", responses, survey="s"),
    }
    publish_report(reports, tables, MARCH, select_cards(["nps"]))
    publish_deduplicated(reports, tables, MARCH, select_cards(["nps"]))
    deduplicated_reports = get_deduplicated_reports(reports)
    assert [
        rows(r.read(MARCH, "nps"), "responses") for r in (reports, deduplicated_reports)
    ] == [[(3,)], [(2,)]]
    dropped_counts = rows(deduplicated_reports.read(MARCH, DROPPED_ROWS))
    assert dropped_counts == [("nps_responses", 3, 1), ("survey_responses", 6, 1)]


def test_custom_cards_are_sorted_charted_and_replaced(spark, reports):
    def build_metrics(spark, _, period):
        data = [("b", 7, None, 1.5), (period.key, 8, 3, None)]
        return literal_table(
            spark, data, "name string, responses int, low int, the_mean double"
        )

    def build_blocks(*args):
        failing_df = build_metrics(*args).select(
            F.raise_error("name").cast("int").alias("never")
        )
        return [("Z", build_metrics(*args)), ("Y", failing_df)]

    definitions = [
        CardDefinition("Last", "archive", build_metrics, order=1, chart="doughnut"),
        CardDefinition("Blocks", "cx", build_blocks, chart="line"),
        CardDefinition("Fails", "business", lambda *_: 1 / 0),
        CardDefinition("Bars", "business", build_metrics, chart="bar_horizontal"),
    ]
    publish_cards(reports, "", FEBRUARY, definitions[:1])
    assert rows(
        publish_cards(reports, "", MARCH, definitions).drop("chart", "error_text")
    ) == [
        (1, "business", "Bars", "ok", 2, "the_mean", 1.5),
        (2, "business", "Fails", "error", None, None, None),
        (3, "cx", "Z", "ok", 2, "low,the_mean", 4.5),
        (4, "cx", "Y", "error", None, None, None),
        (5, "archive", "Last", "ok", 2, "responses", 15.0),
    ]
    points = rows(reports.read(MARCH, "card_001_series"))
    assert points == [(1, "b", "the_mean", 1.5), (2, "2026-03", "the_mean", None)]

    publish_cards(reports, "", MARCH, [])
    outputs = {
        month: set(edition.notes["outputs"])
        for month, edition in reports.editions().items()
    }
    assert outputs == {
        "2026-02": {"cards", "card_001", "card_001_series"},
        "2026-03": {"cards"},
    }
