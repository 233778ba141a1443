"""Tests for report publishing, reruns, backfills, indexing and custom SQL metrics."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from monthwise import Period
from monthwise.plans.custom import run_statement, make_sql_metric
from monthwise.plans.publishing import Draft, Reports
from monthwise.plans.report import (
    Card,
    backfill,
    publish_report,
    summarize_stored_cards,
)
from monthwise.queries import business, surveys
from monthwise.queries.reports import CARDS, select_cards, period_report_run
from monthwise.queries.reports_sql import CARD_ROWS
from monthwise.queries.settings import MODEL_SETTING
from monthwise.sources.stored import StoredTable, begin_version
from tests.support import assert_matches_sql, rows

JANUARY, FEBRUARY, MARCH = Period(2026, 1).through(Period(2026, 3))


@pytest.fixture
def reports(spark, tmp_path):
    return Reports(spark, str(tmp_path))


def test_report_writes_all_cards_charts_and_index(spark, sample, reports, tmp_path):
    period_report_run(spark, sample, MARCH, str(tmp_path))
    for (_, name), statement in CARD_ROWS.items():
        assert_matches_sql(reports.read(MARCH, name), statement, sample)

    (charts_dir,) = tmp_path.glob("2026-03/*/charts")
    assert {path.name for path in charts_dir.iterdir()} == {
        "awareness",
        "ces_trend",
        "response_time",
    }
    lines = [
        line
        for part_file in charts_dir.glob("response_time/part-*")
        for line in part_file.read_bytes().splitlines()
    ]
    stored_rows = [
        row.asDict() for row in reports.read(MARCH, "response_time").collect()
    ]
    assert sorted(map(json.loads, lines), key=str) == sorted(stored_rows, key=str)
    assert rows(StoredTable(spark, f"{tmp_path}/index").read(), "label") == [
        ("Marzo 2026",)
    ]


def test_failed_card_is_recorded_and_other_cards_are_published(spark, sample, reports):
    cards = [
        Card("unplannable", "cx", make_sql_metric("SELECT no_such_column", [])),
        Card(
            "unrunnable",
            "cx",
            make_sql_metric("SELECT string(raise_error('boom')) FROM range(1)", []),
        ),
        Card("blocks", "business", business.open_items),
    ]
    contents = rows(
        publish_report(reports, sample, MARCH, cards).drop("report_month", "section")
    )
    assert [row[:4] for row in contents] == [
        (1, "unplannable", "error", None),
        (2, "unrunnable", "error", None),
        (3, "blocks", "ok", business.custom_metric(spark, sample).count()),
    ]
    assert (
        "no_such_column" in contents[0][4]
        and "boom" in contents[1][4]
        and not contents[2][4]
    )
    with pytest.raises(FileNotFoundError):
        reports.read(MARCH, "unrunnable")


def test_survey_cards_scan_responses_once(spark, sample, reports, monkeypatch):
    scanned_files = []
    original_write = DataFrameWriter.parquet

    def record_inputs_and_write(writer, *args):
        scanned_files.extend(writer._df.inputFiles())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_inputs_and_write)
    card_names = [
        "ces_trend",
        "response_time",
        "doubt_themes",
        "awareness",
        "survey_coverage",
    ]
    contents = publish_report(reports, sample, MARCH, select_cards(card_names))
    assert rows(contents, "status") == [("ok",)] * 5
    assert sum("survey_responses" in path for path in scanned_files) == 1
    coverage = reports.read(MARCH, "survey_coverage")
    assert rows(coverage) == rows(surveys.survey_coverage(spark, sample))


def test_missing_shared_input_fails_only_dependent_cards(spark, reports, tmp_path):
    independent_card = Card("numbers", "cx", lambda spark, *_: spark.range(3))
    cards = [*select_cards(["ces_trend", "awareness"]), independent_card]
    contents = publish_report(reports, f"{tmp_path}/nothing", MARCH, cards)
    assert rows(contents, "card_no", "status") == [
        (1, "error"),
        (2, "error"),
        (3, "ok"),
    ]


def test_model_generated_themes_can_be_published_as_card(
    spark, messy, reports, setting
):
    setting(MODEL_SETTING, "string:capwords")
    publish_report(reports, messy, MARCH, select_cards(["doubt_themes_by_model"]))
    assert set(rows(reports.read(MARCH, "doubt_themes_by_model"), "status")) == {
        ("unreadable",)
    }


def test_rerun_overwrites_only_target_month(spark, reports):
    for period in (FEBRUARY, MARCH):
        reports.publish(period, {"numbers": spark.range(2), "dropped": spark.range(1)})
    reports.publish(MARCH, {"numbers": spark.range(0)})
    assert rows(reports.history("numbers")) == [("2026-02", 0), ("2026-02", 1)]
    assert rows(reports.history("dropped")) == [("2026-02", 0)]


def test_backfill_resumes_after_failure(spark, reports):
    calls, pending_failures = [], [FEBRUARY]

    def flaky_metric(spark, source, period):
        calls.append(period)
        if period in pending_failures:
            raise ConnectionError(pending_failures.pop().key)
        return spark.range(period.month - 1)

    cards = [
        Card("steady", "cx", lambda spark, *_: spark.range(3)),
        Card("flaky", "cx", flaky_metric),
    ]
    with pytest.raises(ConnectionError):
        backfill(reports, "", JANUARY, MARCH, cards)
    assert list(reports.editions()) == ["2026-01"]

    assert backfill(reports, "", JANUARY, MARCH, cards) == [FEBRUARY, MARCH]
    assert backfill(reports, "", JANUARY, MARCH, cards) == []
    assert calls == [JANUARY, FEBRUARY, FEBRUARY, MARCH]
    assert rows(summarize_stored_cards(reports, {"flaky": "id"}).drop("metric")) == [
        ("2026-01", 0, 0, 1),
        ("2026-02", 1, 0, 2),
        ("2026-03", 2, 1, 2),
    ]


def test_single_pass_backfill_matches_per_month_backfill(spark, messy, tmp_path):
    cards = [card for card in CARDS if card.by_month]
    single_pass = Reports(spark, f"{tmp_path}/together")
    per_month = Reports(spark, f"{tmp_path}/apart")
    first, last = Period(2025, 10), Period(2025, 12)
    backfill(single_pass, messy, first, last, cards)
    backfill(
        per_month, messy, first, last, [replace(card, by_month=None) for card in cards]
    )
    for card in cards:
        assert (
            rows(single_pass.history(card.name))
            == rows(per_month.history(card.name))
            != []
        )


def test_index_lists_only_months_with_published_output(spark, reports, tmp_path):
    assert rows(reports.refresh_index()) == []
    reports.publish(FEBRUARY, {"numbers": spark.range(1)})
    reports.draft(MARCH).write("unfinished", spark.range(1))
    (tmp_path / "0000-01").mkdir()
    for name in ("drafts", "2026-13"):
        draft = Draft(begin_version(reports.root / name))
        draft.write("numbers", spark.range(1))
        draft.finish()
    index = reports.refresh_index()
    assert rows(index.dropna().drop("location", "modified_at")) == [
        (1, "2026-13", "2026", "13", "13", "13 2026"),
        (2, "2026-02", "2026", "02", "Febrero", "Febrero 2026"),
    ]


def test_sql_statement_is_parameterized_by_month(spark, sample):
    february = business.period_sql(spark, sample, FEBRUARY).filter("transactions > 0")
    march = business.period_sql(spark, sample, MARCH).filter("prev_transactions > 0")
    assert rows(february, "category", "revenue") == rows(
        march, "category", "prev_revenue"
    )


def test_parameter_values_cannot_inject_sql(spark):
    # Synthetic SQL injection payload.
    payload = "x' UNION ALL SELECT 'y"
    assert rows(run_statement(spark, "SELECT :namespace", 2026, 3, payload)) == [
        (payload,)
    ]
    with pytest.raises(AnalysisException):
        run_statement(spark, business.CATEGORY_COMPARISON, 2026, 3, "range(1) --")
    with pytest.raises(ValueError, match="between 1 and 12"):
        run_statement(spark, "SELECT :month", 2026, 13, "shop")
