"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from monthwise.queries import (
    business,
    campaigns,
    clickstream,
    doubts,
    experience,
    service,
    surveys,
)
from tests.support import physical_plan


@pytest.fixture
def plan(spark, sample, setting):
    setting("spark.sql.maxMetadataStringLength", "10000")
    return lambda query: physical_plan(query(spark, sample))


def find_table_scans(plan_text, table):
    return [line for line in plan_text.splitlines() if f"/{table}.parquet" in line]


def get_scan_columns(scan):
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]))


def test_funnel_scans_each_table_once_with_pushdown_and_column_pruning(plan):
    plan_text = plan(campaigns.campaign_funnel)
    (events_scan,), (tracks_scan,) = find_table_scans(
        plan_text, "message_events"
    ), find_table_scans(plan_text, "page_tracks")
    assert (
        "GreaterThanOrEqual(event_date,2026-03-01)" in events_scan
        and "In(event_type" in events_scan
    )
    assert "LessThan(ds,2026-04-01)" in tracks_scan and "In(path" in tracks_scan
    assert get_scan_columns(events_scan) == {
        "campaign_id",
        "user_id",
        "event_date",
        "event_type",
    }
    assert get_scan_columns(tracks_scan) == {
        "usr",
        "user_id",
        "ds",
        "path",
        "event_data",
    }
    assert "Expand" not in plan_text and "Python" not in plan_text


@pytest.mark.parametrize(
    "query", [business.revenue_mom, business.top_categories, business.period_sql]
)
def test_date_filter_is_pushed_down_to_single_payments_scan(plan, query):
    (scan,) = find_table_scans(plan(query), "payment_transactions")
    assert "GreaterThanOrEqual(created_at" in scan and "LessThan(created_at" in scan


def test_survey_cards_prune_unused_answer_columns(plan):
    answer_columns = {"q1", "q2", "q2_6_text", "q3"}
    expected_columns = {
        surveys.ces_trend: {"q1", "q2"},
        surveys.awareness: {"q2"},
        surveys.response_time: set(),
    }
    for query, columns in expected_columns.items():
        (scan,) = find_table_scans(plan(query), "survey_responses")
        assert get_scan_columns(scan) & answer_columns == columns


@pytest.mark.parametrize(
    "query",
    [
        surveys.survey_clean_responses,
        doubts.fold_comments,
        service.infer_question_roles,
    ],
)
def test_row_level_queries_do_not_shuffle(plan, query):
    assert not re.search(r"\bExchange", plan(query))


@pytest.mark.parametrize(
    "query",
    [campaigns.campaign_funnel, surveys.ces_trend, clickstream.section_behaviour],
)
def test_large_inputs_are_not_broadcast(plan, as_if_large, setting, query):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Broadcast" not in plan(query)


def test_large_lookup_is_salted(plan, as_if_large):
    assert "_salt" in plan(clickstream.visitor_identity_groups)


def test_nps_by_ticket_reason_avoids_joins(plan):
    assert "Join" not in plan(experience.nps_by_ticket_reason)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (business.top_categories, "payment_transactions"),
        (experience.tickets_by_reason, "support_tickets"),
        (surveys.awareness, "survey_responses"),
        (surveys.response_time, "survey_responses"),
    ],
)
def test_ranked_cards_scan_large_inputs_once_without_materializing(
    plan, as_if_large, query, table
):
    plan_text = plan(query)
    assert len(find_table_scans(plan_text, table)) == 1 and "/step-" not in plan_text
