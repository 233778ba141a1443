"""Test that each built-in query returns the same rows as its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from monthwise.queries import (
    analysis,
    analysis_sql,
    audits,
    audits_sql,
    business,
    business_sql,
    campaigns,
    campaigns_sql,
    clickstream,
    clickstream_sql,
    doubts,
    doubts_sql,
    experience,
    experience_sql,
    reports,
    reports_sql,
    service,
    service_sql,
    streams,
    streams_sql,
    surveys,
    surveys_sql,
)
from monthwise.queries.catalog import all_queries
from tests.support import assert_matches_sql, connect_duckdb, physical_plan

QUERIES = {
    reports.period_report_run: reports_sql.REPORT_CONTENTS,
    reports.period_report_rerun: reports_sql.DAILY_FIGURES_AFTER_RERUN,
    reports.period_report_refresh: reports_sql.RESTATED_CARDS,
    reports.period_report_deduplicated: reports_sql.DEDUPLICATED_HEADLINES,
    reports.period_report_from_cards: reports_sql.TEAM_REPORT_CARDS,
    business.revenue_mom: business_sql.REVENUE_MOM,
    business.revenue_bridge: business_sql.REVENUE_BRIDGE,
    business.top_categories: business_sql.TOP_CATEGORIES,
    business.daily_transactions: business_sql.DAILY_TRANSACTIONS,
    business.category_rank_moves: business_sql.CATEGORY_RANK_MOVES,
    business.period_calendar: business_sql.PERIOD_CALENDAR,
    business.format_cells: business_sql.FORMAT_CELLS,
    business.period_sql: business_sql.CATEGORY_COMPARISON,
    business.custom_metric: business_sql.OPEN_ITEMS,
    experience.tickets_by_reason: experience_sql.TICKETS_BY_REASON,
    experience.ticket_resolution_times: experience_sql.TICKET_RESOLUTION_TIMES,
    experience.ticket_backlog: experience_sql.TICKET_BACKLOG,
    experience.ticket_backlog_ages: experience_sql.TICKET_BACKLOG_AGES,
    experience.nps: experience_sql.NPS_OF_MONTH,
    experience.nps_mom: experience_sql.NPS_MOM,
    experience.nps_by_ticket_reason: experience_sql.NPS_BY_TICKET_REASON,
    experience.kpi_history: experience_sql.KPI_HISTORY,
    experience.redelivery_impact: experience_sql.REDELIVERY_IMPACT,
    experience.json_records: experience_sql.TICKET_RECORDS,
    campaigns.campaign_funnel: campaigns_sql.CAMPAIGN_FUNNEL,
    campaigns.campaign_funnel_history: campaigns_sql.CAMPAIGN_FUNNEL_HISTORY,
    campaigns.campaign_trend: campaigns_sql.CAMPAIGN_TREND,
    campaigns.campaign_trend_whole_months: campaigns_sql.CAMPAIGN_TREND_WHOLE_MONTHS,
    campaigns.series_matrix: campaigns_sql.SERIES_MATRIX,
    campaigns.campaign_activity: campaigns_sql.CAMPAIGN_ACTIVITY,
    campaigns.campaign_reach_rollup: campaigns_sql.CAMPAIGN_REACH_ROLLUP,
    campaigns.campaign_stage_patterns: campaigns_sql.CAMPAIGN_STAGE_PATTERNS,
    campaigns.campaign_audience_overlap: campaigns_sql.CAMPAIGN_AUDIENCE_OVERLAP,
    campaigns.same_day_attribution: campaigns_sql.SAME_DAY_ATTRIBUTION,
    campaigns.conversion_lag: campaigns_sql.CONVERSION_LAG,
    campaigns.last_open_attribution: campaigns_sql.LAST_OPEN_ATTRIBUTION,
    campaigns.opener_visit_lift: campaigns_sql.OPENER_VISIT_LIFT,
    campaigns.campaign_same_day_revenue: campaigns_sql.CAMPAIGN_SAME_DAY_REVENUE,
    campaigns.message_events_daily_load: campaigns_sql.DAILY_LOAD_COUNTS,
    campaigns.recipient_state_merge: campaigns_sql.RECIPIENT_STATES,
    clickstream.page_visits: clickstream_sql.PAGE_VISITS,
    clickstream.pricing_step_counts: clickstream_sql.PRICING_STEP_COUNTS,
    clickstream.ordered_page_funnel: clickstream_sql.ORDERED_FUNNEL,
    clickstream.journey_funnel_trend: clickstream_sql.JOURNEY_FUNNEL_TREND,
    clickstream.section_behaviour: clickstream_sql.SECTION_BEHAVIOUR,
    clickstream.visitor_retention: clickstream_sql.VISITOR_RETENTION,
    clickstream.visitor_identity_groups: clickstream_sql.VISITOR_IDENTITY_GROUPS,
    clickstream.page_moves: clickstream_sql.PAGE_MOVES,
    surveys.survey_clean_responses: surveys_sql.CLEAN_RESPONSES,
    surveys.survey_rejects: surveys_sql.RESPONSE_OUTCOMES,
    surveys.survey_response_store: surveys_sql.MONTHLY_SURVEY_FIGURES,
    surveys.ces_trend: surveys_sql.CES_TREND,
    surveys.effort_cards: surveys_sql.EFFORT_CARDS,
    surveys.effort_label_classes: surveys_sql.EFFORT_LABEL_CLASSES,
    surveys.response_time: surveys_sql.RESPONSE_TIME,
    surveys.awareness: surveys_sql.AWARENESS,
    surveys.survey_coverage: surveys_sql.SURVEY_COVERAGE,
    surveys.chart_series: surveys_sql.CHART_SERIES,
    doubts.fold_comments: doubts_sql.FOLDED_COMMENTS,
    doubts.collect_mentions: doubts_sql.NUMBERED_MENTIONS,
    doubts.doubt_mention_totals: doubts_sql.DOUBT_MENTION_TOTALS,
    doubts.doubt_themes: doubts_sql.DOUBT_THEMES,
    doubts.effort_by_theme: doubts_sql.EFFORT_BY_THEME,
    doubts.choice_distribution: doubts_sql.CHOICE_DISTRIBUTION,
    doubts.theme_prompt_batches: doubts_sql.PROMPT_BATCHES,
    doubts.summarize_themes: doubts_sql.BATCH_THEMES,
    doubts.model_themes_card: doubts_sql.KEYWORD_THEMES_CARD,
    doubts.parse_theme_replies: doubts_sql.REPLY_THEMES,
    doubts.theme_reply_audit: doubts_sql.REPLY_AUDIT,
    service.survey_catalog: service_sql.SURVEY_CATALOG,
    service.survey_questions: service_sql.SURVEY_QUESTIONS,
    service.infer_question_roles: service_sql.QUESTION_ROLES,
    service.suggest_surveys: service_sql.SUGGESTED_SURVEYS,
    service.survey_discovery: service_sql.DISCOVERED_SURVEYS,
    analysis.user_month_facts: analysis_sql.USER_MONTH_FACTS,
    analysis.rate_change_significance: analysis_sql.RATE_CHANGES,
    audits.source_quality_audit: audits_sql.SOURCE_QUALITY,
    audits.load_completeness: audits_sql.LOAD_COMPLETENESS,
    audits.period_publish_gate: audits_sql.PUBLISH_GATE,
    audits.daily_volume_alerts: audits_sql.VOLUME_ALERTS,
    audits.survey_repeat_audit: audits_sql.REPEATED_RESPONSES,
    audits.user_key_match_audit: audits_sql.USER_KEY_MATCH,
    streams.stream_daily_transactions: streams_sql.DAILY_TRANSACTIONS,
    streams.stream_nps: streams_sql.MONTHLY_NPS,
    streams.stream_effort_counts: streams_sql.DAILY_EFFORT_COUNTS,
    streams.stream_campaign_stages: streams_sql.CAMPAIGN_STAGES,
    streams.stream_same_day_conversions: streams_sql.SAME_DAY_CONVERSIONS,
    streams.stream_ticket_upsert: experience_sql.CURRENT_TICKETS,
    streams.stream_visit_sessions: streams_sql.VISIT_SESSIONS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", QUERIES, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def outcomes():
    return {}


@pytest.fixture
def side_by_side(request, outcomes):
    """Return a runner that checks a test's parametrized queries concurrently.

    Query planning dominates the runtime on these small inputs, so the first case of each test
    checks all selected queries in a thread pool. Each case then reports its own cached result.
    """
    test_name = request.node.originalname

    def run(check, query):
        if test_name not in outcomes:
            cases = [
                item for item in request.session.items if item.originalname == test_name
            ]
            selected_queries = [case.callspec.params["query"] for case in cases]
            with ThreadPoolExecutor(5) as pool:
                outcomes[test_name] = {
                    q: pool.submit(check, q) for q in reversed(selected_queries)
                }
        outcomes[test_name][query].result()

    return run


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample, side_by_side, query):
    def check(query_fn):
        result_df = query_fn(spark, sample)
        assert_matches_sql(result_df, QUERIES[query_fn], sample)
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython", physical_plan(result_df)
        )

    side_by_side(check, query)


@parametrize_queries
def test_matches_sql_on_messy_tables_treated_as_large(
    spark, messy, as_if_large, setting, side_by_side, query
):
    # The data spans the start of DST in this time zone, which must not affect the results.
    setting("spark.sql.session.timeZone", "America/New_York")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def check(query_fn):
        assert connect_duckdb(messy).sql(QUERIES[query_fn]).fetchall()
        assert_matches_sql(query_fn(spark, messy), QUERIES[query_fn], messy)

    side_by_side(check, query)


@pytest.mark.parametrize("query", all_queries().values(), ids=all_queries())
def test_handles_empty_tables(spark, empty, side_by_side, query):
    def check(query_fn):
        result_df = query_fn(spark, empty)
        if query_fn in QUERIES:
            assert_matches_sql(result_df, QUERIES[query_fn], empty)
        else:
            assert result_df.count() == (
                4 if query_fn is experience.detractor_drivers else 0
            )

    side_by_side(check, query)


SORT_COLUMNS = {
    business.top_categories: ["rank_no"],
    business.daily_transactions: ["day"],
    experience.tickets_by_reason: ["rank_no"],
    campaigns.campaign_funnel: ["country", "channel", "flow"],
    campaigns.campaign_trend: ["month", "country", "channel"],
    surveys.ces_trend: ["survey", "month"],
    surveys.response_time: ["display_order", "survey"],
    surveys.awareness: ["rank_no"],
    doubts.doubt_mention_totals: ["display_order", "survey"],
}


@pytest.mark.parametrize("query", SORT_COLUMNS, ids=lambda query: query.__name__)
def test_card_rows_are_sorted_for_display(
    spark, messy, as_if_large, side_by_side, query
):
    def check(query_fn):
        sort_keys = [
            [row[name] for name in SORT_COLUMNS[query_fn]]
            for row in query_fn(spark, messy).collect()
        ]
        assert sort_keys == sorted(sort_keys)

    side_by_side(check, query)
