"""DuckDB reference SQL for the final output tables of the streaming jobs."""

from __future__ import annotations

from monthwise.queries.campaigns_sql import FUNNELS
from monthwise.queries.shared_sql import (
    EFFORT_COUNTS,
    LISTED_EVENTS,
    NPS,
    NPS_CLASSES,
    OPENED,
    VALID_RESPONSES,
    VISITS,
    month,
    build_sessions_sql,
)

DAILY_TRANSACTIONS = """
SELECT created_at::DATE AS day, count(*) AS transactions, sum(amount) AS amount
FROM payment_transactions WHERE created_at IS NOT NULL GROUP BY 1
"""

MONTHLY_NPS = f"""
WITH answers AS (
    SELECT DISTINCT nps_id, user_id, response_date, score
    FROM nps_responses WHERE response_date IS NOT NULL
)
SELECT *, {NPS}
FROM (SELECT {month("response_date")} AS month, {NPS_CLASSES} FROM answers GROUP BY 1)
"""

DAILY_EFFORT_COUNTS = f"""
WITH {VALID_RESPONSES}
SELECT survey, started_at::DATE AS day, {EFFORT_COUNTS} FROM valid_responses GROUP BY 1, 2
"""

CAMPAIGN_STAGES = f"""
WITH {FUNNELS} SELECT * EXCLUDE (conv_costs, conv_pricing, conv_rate) FROM funnels
"""

SAME_DAY_CONVERSIONS = f"""
WITH {LISTED_EVENTS}, {VISITS}
SELECT DISTINCT country, channel, flow, user_id, event_date AS day, target
FROM listed_events JOIN visits USING (user_id) WHERE {OPENED} AND event_date = visit_date
"""

VISIT_SESSIONS = f"""
WITH views AS (
    SELECT DISTINCT track_id, usr.user_id AS user_id, tracked_at
    FROM page_tracks WHERE usr.user_id IS NOT NULL AND tracked_at IS NOT NULL
), {build_sessions_sql("user_id")}
SELECT * FROM sessions
"""
