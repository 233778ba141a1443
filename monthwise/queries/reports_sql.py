"""DuckDB reference SQL for the report publishing queries."""

from __future__ import annotations

import re
from collections.abc import Mapping

from monthwise.queries import (
    business_sql,
    campaigns_sql,
    doubts_sql,
    experience_sql,
    surveys_sql,
)
from monthwise.queries.shared_sql import month

CARD_ROWS = {
    ("business", "revenue_mom"): business_sql.REVENUE_MOM,
    ("business", "top_categories"): business_sql.TOP_CATEGORIES,
    ("product", "ces_trend"): surveys_sql.CES_TREND,
    ("product", "response_time"): surveys_sql.RESPONSE_TIME,
    ("product", "doubt_themes"): doubts_sql.DOUBT_THEMES,
    ("product", "awareness"): surveys_sql.AWARENESS,
    ("product", "campaign_funnel"): campaigns_sql.CAMPAIGN_FUNNEL,
    ("product", "campaign_trend"): campaigns_sql.CAMPAIGN_TREND,
    ("cx", "tickets_by_reason"): experience_sql.TICKETS_BY_REASON,
    ("cx", "nps"): experience_sql.NPS_OF_MONTH,
}

REPORT_CONTENTS = "UNION ALL".join(f"""
SELECT '2026-03' AS report_month, {card_no} AS card_no, '{section}' AS section,
       '{metric}' AS metric, 'ok' AS status, count(*) AS row_count, NULL::VARCHAR AS error_text
FROM ({card_sql})
""" for card_no, ((section, metric), card_sql) in enumerate(CARD_ROWS.items(), start=1))

DAILY_FIGURES_AFTER_RERUN = f"""
SELECT {month("created_at")} AS report_month, created_at::DATE AS day, count(*) AS transactions,
       sum(amount) AS revenue
FROM payment_transactions
WHERE report_month = '2026-03' OR (report_month = '2026-02' AND loaded_at < '2026-03-03')
GROUP BY 1, 2
"""


def _substitute_tables(query: str, overrides: Mapping[str, str]) -> str:
    """Shadow each table in ``overrides`` with a CTE, where ``{}`` refers to the original table."""
    source_ctes = ", ".join(f"whole_{name} AS (FROM {name})" for name in overrides)
    override_ctes = ", ".join(
        f"{n} AS ({sql.format(f'whole_{n}')})" for n, sql in overrides.items()
    )
    return f"WITH {source_ctes} FROM (WITH {override_ctes} FROM ({query}))"


# (month key, month start, month end, previous month start, previous month end, trend start)
_MONTHS = [
    ("2025-10", "2025-10-01", "2025-10-31", "2025-09-01", "2025-09-30", "2025-05-31"),
    ("2025-11", "2025-11-01", "2025-11-30", "2025-10-01", "2025-10-31", "2025-06-30"),
    ("2025-12", "2025-12-01", "2025-12-31", "2025-11-01", "2025-11-30", "2025-07-31"),
    ("2026-01", "2026-01-01", "2026-01-31", "2025-12-01", "2025-12-31", "2025-08-31"),
    ("2026-02", "2026-02-01", "2026-02-28", "2026-01-01", "2026-01-31", "2025-09-28"),
    ("2026-03", "2026-03-01", "2026-03-31", "2026-02-01", "2026-02-28", "2025-10-31"),
]

_EVENTS = {"message_events": "event_date"}

# metric -> (card SQL, column to sum, window start, date column of each source table)
_REFRESHED_CARDS = {
    "revenue_mom": (
        business_sql.REVENUE_MOM,
        "transactions",
        "2026-02-01",
        {"payment_transactions": "created_at"},
    ),
    "tickets_by_reason": (
        experience_sql.TICKETS_BY_REASON,
        "tickets",
        "2026-03-01",
        {"support_tickets": "created_at"},
    ),
    "nps": (
        experience_sql.NPS_OF_MONTH,
        "responses",
        "2026-03-01",
        {"nps_responses": "response_date"},
    ),
    "campaign_funnel": (
        campaigns_sql.CAMPAIGN_FUNNEL,
        "sent",
        "2026-03-01",
        _EVENTS | {"page_tracks": "ds"},
    ),
    "campaign_trend": (campaigns_sql.CAMPAIGN_TREND, "sent", "2025-10-31", _EVENTS),
}


def _build_restated_card_sql(metric: str, dates: tuple[str, ...]) -> str:
    """Build one card's restatement query for March, then replace March's dates with ``dates``."""
    card_sql, total_col, window_start, date_cols = _REFRESHED_CARDS[metric]
    initial_sql = _substitute_tables(
        card_sql, dict.fromkeys(date_cols, "FROM {} WHERE loaded_at < '2026-04-01'")
    )
    late_count_sql = " + ".join(
        f"""(SELECT count(*) FROM {table} WHERE loaded_at >= '2026-04-01'
             AND {date_col}::DATE BETWEEN '{window_start}' AND '2026-03-31')"""
        for table, date_col in date_cols.items()
    )
    march_sql = f"""(
WITH first_version AS MATERIALIZED ({initial_sql}), last_version AS MATERIALIZED ({card_sql})
SELECT '2026-03' AS report_month, '{metric}' AS metric, new_rows, 1 + (new_rows > 0)::INT AS run_no,
       (SELECT count(*) FROM (FROM last_version EXCEPT FROM first_version)) AS changed_rows,
       (SELECT coalesce(sum({total_col}), 0)::BIGINT FROM first_version) AS total_before,
       (SELECT coalesce(sum({total_col}), 0)::BIGINT FROM last_version) AS total_after
FROM (SELECT {late_count_sql} AS new_rows))"""
    date_map = dict(zip(_MONTHS[-1], dates))
    return re.sub(
        r"20\d\d-\d\d(-\d\d)?",
        lambda match: date_map.get(match[0], match[0]),
        march_sql,
    )


RESTATED_CARDS = " UNION ALL ".join(
    _build_restated_card_sql(metric, dates)
    for metric in _REFRESHED_CARDS
    for dates in _MONTHS
)

_DEDUPLICATED_TABLES = dict.fromkeys(
    ("payment_transactions", "nps_responses"),
    "SELECT DISTINCT * EXCLUDE (loaded_at) FROM {}",
) | {
    "support_tickets": experience_sql.CURRENT_TICKETS.replace("support_tickets", "{}"),
    "survey_responses": """FROM {} QUALIFY coalesce(response_id, '') = ''
        OR row_seq = max(row_seq) OVER (PARTITION BY survey, response_id)""",
}

DEDUPLICATED_HEADLINES = _substitute_tables(
    f"""
SELECT 'revenue_mom' AS metric, period AS label, transactions AS item_count,
       revenue::DOUBLE AS value
FROM ({business_sql.REVENUE_MOM})
UNION ALL
SELECT 'top_categories', category, transactions, revenue FROM ({business_sql.TOP_CATEGORIES})
UNION ALL
SELECT 'tickets_by_reason', reason, tickets, avg_resolution_hours
FROM ({experience_sql.TICKETS_BY_REASON})
UNION ALL
SELECT 'nps', NULL, responses, nps FROM ({experience_sql.NPS_OF_MONTH})
UNION ALL
SELECT 'response_time', survey, responses, mean_min FROM ({surveys_sql.RESPONSE_TIME})
UNION ALL
SELECT 'awareness', answer, responses, pct_total FROM ({surveys_sql.AWARENESS})
""",
    _DEDUPLICATED_TABLES,
)


def build_team_report_cards_sql(
    themes_sql: str = doubts_sql.KEYWORD_THEMES_CARD,
) -> str:
    """Build the query that lists the team report's cards, using ``themes_sql`` for themes."""
    return f"""
WITH cards(place, section, title, row_count, series, series_sum) AS (
    SELECT [1], 'business', 'Days', count(*), NULL, NULL FROM ({business_sql.DAILY_TRANSACTIONS})
    UNION ALL
    SELECT [2, card_no], 'product', survey, count(*), 'pct_easy,pct_neutral,pct_difficult',
           sum(list_sum([pct_easy, pct_neutral, pct_difficult]))
    FROM ({surveys_sql.EFFORT_CARDS}) GROUP BY card_no, survey
    UNION ALL
    SELECT [3], 'product', 'Minutes', count(*), 'mean_min', sum(mean_min)
    FROM ({surveys_sql.RESPONSE_TIME})
    UNION ALL
    SELECT [4], 'product', 'Themes', count(*), NULL, NULL FROM ({themes_sql})
)
SELECT row_number() OVER (ORDER BY place)::INT AS card_no, section, title, 'ok' AS status,
       row_count, series, series_sum
FROM cards
"""


TEAM_REPORT_CARDS = build_team_report_cards_sql()
