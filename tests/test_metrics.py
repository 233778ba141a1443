"""Tests for the business rules of the report metrics, using small hand-computed cases."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from monthwise import Period
from monthwise.metrics import (
    attribution,
    business,
    discovery,
    doubts,
    experience,
    surveys,
)
from monthwise.metrics.clickstream import Target
from tests.support import rows, table

MARCH = Period(2026, 3)
DAY = date(2026, 3, 10)
NOON = datetime(2026, 3, 10, 12)


def make_column_records(column, *values):
    return [{column: value} for value in values]


def test_revenue_includes_row_for_empty_month(spark):
    amounts = make_column_records("amount", Decimal(10), Decimal(20), None)
    payments = table(spark, "payment_transactions", amounts, created_at=NOON)
    assert rows(business.revenue_mom(payments, MARCH)) == [
        ("Mes actual", "2026-03-01", "2026-03-31", 3, 30, 15),
        ("Mes anterior", "2026-02-01", "2026-02-28", 0, None, None),
    ]


def test_category_percentages_are_computed_before_top_ten_limit(spark):
    categories = make_column_records("category", *"abcdefghijk", None)
    payments = table(
        spark, "payment_transactions", categories, created_at=NOON, amount=Decimal(1)
    )
    actual = rows(
        business.top_categories(payments, MARCH),
        "rank_no",
        "category",
        "pct_transactions",
    )
    assert actual == [
        (rank, name, 8.33) for rank, name in enumerate([None, *"abcdefghi"], start=1)
    ]


def test_open_tickets_are_counted_but_excluded_from_resolution_time(spark):
    records = make_column_records("resolution_time_hours", 1.1, 1.2, None)
    null_reason = {"reason": None, "resolution_time_hours": -0.25}
    tickets = table(
        spark, "support_tickets", [*records, null_reason], reason="a", created_at=NOON
    )
    assert rows(experience.tickets_by_reason(tickets, MARCH)) == [
        (1, "a", 3, 75.0, 1.2),
        (2, None, 1, 25.0, -0.3),
    ]


def test_nps_is_computed_from_counts_not_rounded_percentages(spark):
    responses = table(
        spark,
        "nps_responses",
        make_column_records("score", 10, 9, None),
        response_date=NOON,
    )
    assert rows(experience.nps(responses, MARCH)) == [(3, 66.7, 0.0, 33.3, 33.3)]
    assert rows(experience.nps(responses, MARCH.previous)) == [
        (0, None, None, None, None)
    ]


def test_ticket_lookback_window_is_thirty_days_inclusive(spark):
    epsilon = timedelta(microseconds=1)
    lookback = timedelta(days=30)
    ages = [
        ("oldest", lookback),
        ("newest", 0 * epsilon),
        ("out", lookback + epsilon),
        ("out", -epsilon),
    ]
    records = [{"reason": reason, "created_at": NOON - age} for reason, age in ages]
    tickets = table(spark, "support_tickets", records, user_id="u")
    responses = table(
        spark,
        "nps_responses",
        make_column_records("user_id", "u", "u", None),
        response_date=NOON,
    )
    actual = experience.nps_by_ticket_reason(responses, tickets, MARCH)
    assert rows(actual, "had_ticket", "reason", "responses") == [
        (False, None, 1),
        (True, "newest", 2),
        (True, "oldest", 2),
    ]


@pytest.fixture
def funnel(spark):
    def run_funnel(events, tracks, **options):
        dimensions = {"country": "XA", "channel": "PUSH", "flow": "f"}
        result = attribution.campaign_funnel(
            table(
                spark,
                "message_events",
                events,
                campaign_id=1,
                user_id="u",
                event_date=DAY,
            ),
            table(
                spark,
                "campaigns",
                make_column_records("campaign_id", 1, 2),
                **dimensions,
            ),
            table(spark, "page_tracks", tracks, usr={"user_id": "u"}, ds=DAY),
            MARCH,
            **options,
        )
        return rows(result.drop(*dimensions))

    return run_funnel


def test_funnel_counts_users_once_per_stage_and_conversions_per_target(funnel):
    event_types = ("create", "shown", "open")
    events = [
        {"campaign_id": n, "event_type": event_type}
        for n in (1, 2)
        for event_type in event_types
    ]
    tracks = [
        {"path": "/costs"},
        {"path": "/pricing", "event_data": '{"step": "\\u003101"}'},
    ]
    assert funnel(events, tracks) == [(1, 1, 1, 100.0, 1, 1, 200.0)]


def test_next_day_visit_is_not_a_conversion(funnel):
    tracks = [{"path": "/costs", "ds": DAY + timedelta(days=1)}]
    assert funnel([{"event_type": "open"}], tracks) == [(0, 0, 1, None, 0, 0, 0.0)]


def test_funnel_omits_groups_without_known_users_or_stages(funnel):
    assert (
        funnel([{"event_type": "open", "user_id": None}, {"event_type": "click"}], [])
        == []
    )


def test_funnel_accepts_custom_stages_and_targets(funnel):
    stages = {"delivered": ["landed"], "opened": ["click"]}
    events = make_column_records("event_type", "landed", "click")
    targets = [Target("help", "/help")]
    actual = funnel(events, [{"path": "/help"}], stages=stages, targets=targets)
    assert actual == [(1, 1, 100.0, 1, 100.0)]


@pytest.fixture
def survey(spark):
    def make_inputs(answers, **spec):
        records = [{"row_seq": n} | answer for n, answer in enumerate(answers)]
        defaults = {"survey": "s", "finished": "True", "start_date": str(NOON)}
        specs = table(
            spark, "survey_specs", [spec], survey="s", sheet_tab="tab", display_order=1
        )
        return table(spark, "survey_responses", records, **defaults), specs, MARCH

    return make_inputs


def test_ces_percentages_exclude_blanks_and_round_half_even(survey):
    answers = make_column_records("q1", "Fácil", *["Difícil"] * 15, "", "4")
    assert rows(surveys.ces_trend(*survey(answers))) == [
        ("s", "2026-03", "mar", 6.2, None, 93.8, 16)
    ]


def test_response_time_excludes_outliers(survey):
    durations = make_column_records(
        "duration_seconds", "19", "20", "60", "120", "3600", "3601", "abc"
    )
    assert rows(surveys.response_time(*survey(durations))) == [
        ("s", 1, 15.8, 1.5, 0.3, 60, 4, "ok")
    ]
    only_outliers = surveys.response_time(*survey(durations[:1]))
    assert rows(only_outliers, "median_min", "status") == [(None, "no_valid_answers")]


def test_awareness_strips_whitespace_and_preserves_case(survey):
    actual = surveys.awareness(
        *survey(make_column_records("q2", "Sim", "Sim\t", "sim", "1")), "s"
    )
    assert rows(actual) == [(1, "Sim", 2, 66.7), (2, "sim", 1, 33.3)]


def test_free_text_mentions_are_numbered_after_all_choices(survey):
    answers = [
        {"q2": "Pix, Taxas,,Outro", "q2_6_text": "custo do frete"},
        {"q2": "Prazos"},
    ]
    spec = {
        "doubts_column": "q2",
        "doubts_type": "multichoice",
        "other_column": "q2_6_text",
    }
    actual = rows(
        doubts.get_numbered_mentions(*survey(answers, **spec)), "mention_no", "mention"
    )
    assert actual == [(1, "Taxas"), (2, "Outro"), (3, "Prazos"), (4, "custo do frete")]


def test_question_roles_follow_json_key_order(spark):
    # The last question is deliberately malformed.
    questions = {
        "QID3": {},
        "QID7": {"questionType": {"type": "TE"}},
        "QID2": {"questionType": 5},
    }
    body = json.dumps({"result": {"questions": questions}})
    definitions = table(spark, "survey_definitions", [{"survey_id": "a", "body": body}])
    assert rows(discovery.infer_question_roles(definitions)) == [
        ("a", 3, "QID3", "QID7", "QID2")
    ]


def test_median_resolution_time_is_exact(spark):
    hours = {
        "quick": [0.01, 0.02, 0.04, -1.0, float("nan"), None],
        "slow": [1e12, 3e12],
    }
    records = [
        {"reason": key, "resolution_time_hours": h} for key in hours for h in hours[key]
    ]
    records = [record | {"ticket_id": n} for n, record in enumerate(records)]
    tickets = table(spark, "support_tickets", records, created_at=NOON)
    actual = rows(experience.ticket_resolution_times(tickets, MARCH))
    assert actual == [("quick", 6, 1, pytest.approx(1.2)), ("slow", 2, 0, 1.2e14)]


def test_ces_trend_supports_custom_survey_order(spark):
    answer = {"finished": "1", "start_date": "2026-03-02 10:00:00", "q1": "Fácil"}
    responses = table(
        spark, "survey_responses", make_column_records("survey", *"abcd"), **answer
    )
    specs = table(
        spark, "survey_specs", make_column_records("survey", *"abcd"), sheet_tab="tab"
    )
    trend = surveys.ces_trend(responses, specs, MARCH, order=["d", "b"])
    assert [row.survey for row in trend.collect()] == list("dbac")
