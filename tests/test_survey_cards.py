"""Tests for survey cards: month-partitioned store, extra columns, effort scales, model themes."""

import json
import re

import pytest
from pyspark.sql import functions as F

from monthwise import Period
from monthwise.cli import main
from monthwise.functions.scores import DIFFICULT
from monthwise.metrics import surveys as metrics
from monthwise.metrics.doubts import doubt_themes
from monthwise.plans.clean_store import CleanResponseStore
from monthwise.plans.publishing import Reports
from monthwise.plans.responses import categorize_all_batches
from monthwise.plans.service import store_effort_scales
from monthwise.queries import doubts, doubts_sql, surveys, surveys_sql
from monthwise.queries.reports_sql import CARD_ROWS
from monthwise.sources.stored import StoredTable
from monthwise.sources.tables import SCHEMAS
from tests.support import assert_matches_sql, physical_plan, rows, table

MARCH = Period(2026, 3)
SURVEY_CARDS = ("ces_trend", "response_time", "doubt_themes", "awareness")


def make_survey_spec(spark, **fields):
    return table(
        spark, "survey_specs", [fields], survey="s", sheet_tab="tab", display_order=1
    )


def test_extra_columns_do_not_affect_cards(spark, messy):
    responses, specs = surveys.survey_tables(spark, messy)
    extra_columns = {
        "started_at",
        "outcome",
        "effort_answer",
        "seconds",
        "month",
        "answer_to_q1",
        "a.b",
    }
    extra_columns |= SCHEMAS["survey_specs"].keys() - {"survey"}
    extended_df = responses.withColumns(
        dict.fromkeys(extra_columns, F.lit("2026-03-05 10:00:00"))
    )
    source = {"survey_responses": extended_df, "survey_specs": specs}
    for query, statement in {
        surveys.survey_clean_responses: surveys_sql.CLEAN_RESPONSES,
        surveys.survey_rejects: surveys_sql.RESPONSE_OUTCOMES,
        surveys.response_time: surveys_sql.RESPONSE_TIME,
        surveys.survey_coverage: surveys_sql.SURVEY_COVERAGE,
        doubts.doubt_themes: doubts_sql.DOUBT_THEMES,
    }.items():
        assert_matches_sql(query(spark, source), statement, messy)


@pytest.mark.parametrize(
    "query", [surveys.ces_trend, doubts.doubt_themes, doubts.fold_comments]
)
def test_text_normalization_uses_no_python_udfs(spark, sample, query):
    assert not re.search("Python|Arrow", physical_plan(query(spark, sample)))


def test_cards_from_clean_store_match_sql_and_prune_partitions(spark, sample, tmp_path):
    store_path = f"{tmp_path}/clean"
    output_path = f"{tmp_path}/reports"
    assert (
        main(["clean-responses", f"--source={sample}", f"--output={store_path}"]) == 0
    )
    options = [
        f"--source={sample}",
        f"--output={output_path}",
        f"--clean-store={store_path}",
    ]
    assert main(["report", *options, "--month=2026-03", "--cards", *SURVEY_CARDS]) == 0
    for name in SURVEY_CARDS:
        published_df = Reports(spark, output_path).read(MARCH, name)
        assert_matches_sql(published_df, CARD_ROWS["product", name], sample)

    def get_scanned_months(card_df):
        assert not any("survey_responses" in path for path in card_df.inputFiles())
        return sorted(
            set(re.findall(r"shard=([\d-]+)", " ".join(card_df.inputFiles())))
        )

    inputs = (
        CleanResponseStore(spark, store_path).responses,
        surveys.survey_tables(spark, sample)[1],
        MARCH,
    )
    assert get_scanned_months(metrics.response_time(*inputs)) == ["2026-03"]
    assert get_scanned_months(doubt_themes(*inputs, {})) == ["2026-03"]
    assert get_scanned_months(metrics.ces_trend(*inputs)) == [
        m.key for m in MARCH.whole_months(6).months
    ]


def test_incremental_load_writes_only_new_rows_and_accepts_new_questions(
    spark, tmp_path
):
    def make_responses(*month_numbers):
        records = [
            {"row_seq": n, "start_date": f"2026-0{n}-09 10:00:00"}
            for n in month_numbers
        ]
        return table(
            spark, "survey_responses", records, survey="s", finished="1", q1="fácil"
        )

    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")}

    store = CleanResponseStore(spark, str(tmp_path))
    specs = make_survey_spec(spark, effort_column="Q 4")
    store.load(make_responses(1, 2), specs)
    first_mtimes = get_file_mtimes()
    store.load(make_responses(2, 3).withColumnRenamed("q1", "Q 4"), specs)
    assert {
        path.parent.name for path, _ in get_file_mtimes().items() ^ first_mtimes.items()
    } == {"shard=2026-03"}
    second_mtimes = get_file_mtimes()
    store.load(make_responses(1, 3), specs)
    assert get_file_mtimes() == second_mtimes
    for case_specs, expected_months in (
        (specs, ["2026-03"]),
        (make_survey_spec(spark), ["2026-01", "2026-02"]),
    ):
        trend = metrics.ces_trend(store.responses, case_specs, MARCH)
        assert rows(trend, "month", "responses") == [
            (month, 1) for month in expected_months
        ]


def test_effort_cards_use_stored_scale_and_are_added_to_existing_report(
    spark, messy, tmp_path
):
    reports = Reports(spark, str(tmp_path))
    reports.publish(MARCH, {"numbers": spark.range(2)})
    responses, specs = surveys.survey_tables(spark, messy)
    source = {"survey_responses": responses.filter("q1 = '4'"), "survey_specs": specs}
    store_effort_scales(spark, {"ticks": {DIFFICULT: [4]}}, f"{tmp_path}/effort_scales")
    surveys.effort_cards(
        spark, source, MARCH, str(tmp_path), order=["ticks", "plan_offers"]
    )

    first_two_cards = reports.read(MARCH, "effort_cards").filter("card_no <= 2")
    assert set(
        rows(first_two_cards, "card_no", "survey", "pct_difficult", "status")
    ) == {
        (1, "ticks", 100.0, "ok"),
        (2, "plan_offers", None, "no_valid_answers"),
    }
    assert reports.read(MARCH, "numbers").count() == 2


def test_all_batches_are_stored_and_failures_are_isolated(spark, tmp_path):
    def categorize(survey, batch, batch_no, known=None):
        if batch_no == 2:
            raise TimeoutError("made up for the test")
        themes = known or [f"theme of {mention}" for mention in batch]
        return json.dumps([{"categoria": theme, "cantidad": 1} for theme in themes])

    mentions = [f"doubt {n}" for n in range(17)]
    defaults = {"survey": "s", "finished": "1", "start_date": "2026-03-09 10:00:00"}
    records = [{"row_seq": n, "q3": text} for n, text in enumerate(mentions)]
    responses = table(spark, "survey_responses", records, **defaults)
    specs = make_survey_spec(spark, doubts_column="q3")
    card_df = categorize_all_batches(
        responses, specs, MARCH, categorize, str(tmp_path), size=5
    )
    accepted_rows = [
        ("s", f"theme of {text}", 2, 11.8, 2, "ok") for text in mentions[:5]
    ]
    assert rows(card_df) == [("s", None, 7, 41.2, 2, "rejected"), *accepted_rows]

    stored_batches = rows(
        StoredTable(spark, str(tmp_path)).read(), "batch_no", "verdict", "mentions"
    )
    assert [row[1] for row in stored_batches] == [
        "ok",
        "failed",
        "ok",
        "count_mismatch",
    ]
    assert [mention for row in stored_batches for mention in row[2]] == mentions
