"""DuckDB reference SQL for the campaign queries."""

from __future__ import annotations

from monthwise.queries.shared_sql import (
    DELIVERED,
    LISTED_EVENTS,
    OPENED,
    OPEN_RATE,
    SENT,
    STAGE_USERS,
    VISITS,
    in_march,
    month,
    percent,
)

_HAS_USERS = "sent + delivered + opened > 0"

FUNNELS = f"""{LISTED_EVENTS}, {VISITS}, funnels AS (
    SELECT month, country, channel, flow, sent, delivered, opened, {OPEN_RATE},
           conv_costs, conv_pricing, {percent("conv_costs + conv_pricing", "opened")} AS conv_rate
    FROM (
        SELECT {month("event_date")} AS month, country, channel, flow, {STAGE_USERS},
               count(DISTINCT user_id) FILTER ({OPENED} AND target = 'costs') AS conv_costs,
               count(DISTINCT user_id) FILTER ({OPENED} AND target = 'pricing') AS conv_pricing
        FROM listed_events
        LEFT JOIN (SELECT user_id, visit_date AS event_date, target FROM visits)
            USING (user_id, event_date)
        GROUP BY ALL
    )
    WHERE {_HAS_USERS}
)"""

CAMPAIGN_FUNNEL = f"""
WITH {FUNNELS}
SELECT * EXCLUDE (month) FROM funnels WHERE month = '2026-03' ORDER BY country, channel, flow
"""

CAMPAIGN_FUNNEL_HISTORY = f"""
WITH {FUNNELS}
SELECT this.*, this.opened - prev.opened AS opened_change
FROM funnels this
LEFT JOIN funnels prev
  ON (prev.country, prev.channel, prev.flow) = (this.country, this.channel, this.flow)
 AND (prev.month || '-01')::DATE + INTERVAL 1 MONTH = (this.month || '-01')::DATE
"""


def _build_trend_sql(start_date: str) -> str:
    return f"""
WITH {LISTED_EVENTS}
SELECT *, {OPEN_RATE}
FROM (SELECT {month("event_date")} AS month, country, channel, {STAGE_USERS}
      FROM listed_events WHERE event_date BETWEEN '{start_date}' AND '2026-03-31' GROUP BY ALL)
WHERE {_HAS_USERS} ORDER BY month, country, channel
"""


CAMPAIGN_TREND = _build_trend_sql("2025-10-31")
CAMPAIGN_TREND_WHOLE_MONTHS = _build_trend_sql("2025-10-01")

SERIES_MATRIX = f"""
WITH trend AS ({CAMPAIGN_TREND}), grid AS (
    SELECT country, channel, unnest((SELECT list(DISTINCT month) FROM trend)) AS month
    FROM (SELECT DISTINCT country, channel FROM trend)
)
SELECT month, dense_rank() OVER (ORDER BY month)::INT AS month_no, country, channel,
       country || ' ' || channel AS series, open_rate AS value
FROM grid LEFT JOIN trend USING (month, country, channel)
"""

CAMPAIGN_ACTIVITY = f"""
SELECT campaign_id, flow IS NOT NULL AS is_listed, country, channel, flow,
       count(event_id) AS events, {STAGE_USERS}, max(event_date) AS last_event_date
FROM campaigns
FULL JOIN (SELECT * FROM message_events WHERE {in_march("event_date")} AND campaign_id IS NOT NULL)
    USING (campaign_id)
GROUP BY ALL
"""

CAMPAIGN_REACH_ROLLUP = f"""
WITH {LISTED_EVENTS}, recent AS (
    SELECT *, {month("event_date")} AS month
    FROM listed_events WHERE event_date BETWEEN '2025-10-01' AND '2026-03-31'
)
SELECT *, {OPEN_RATE}
FROM (SELECT month, country, channel, {STAGE_USERS}
      FROM recent GROUP BY CUBE (month, country, channel))
WHERE {_HAS_USERS}
"""

_RECIPIENTS = f"""{LISTED_EVENTS}, recipients AS (
    SELECT country, channel, flow, user_id, bool_or({SENT}) AS was_sent,
           bool_or({DELIVERED}) AS was_delivered, bool_or({OPENED}) AS was_opened
    FROM listed_events WHERE {in_march("event_date")} GROUP BY ALL
)"""

CAMPAIGN_STAGE_PATTERNS = f"""
WITH {_RECIPIENTS}
SELECT country, channel, flow, was_sent, was_delivered, was_opened, count(*) AS users
FROM recipients WHERE was_sent OR was_delivered OR was_opened GROUP BY ALL
"""

CAMPAIGN_AUDIENCE_OVERLAP = f"""
WITH {LISTED_EVENTS}, audiences AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS users
    FROM (SELECT DISTINCT campaign_id, user_id
          FROM listed_events WHERE {DELIVERED} AND {in_march("event_date")})
)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.users AS users_a,
       b.users AS users_b, count(*) AS shared_users,
       count(*) / (a.users + b.users - count(*)) AS overlap_share
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id
GROUP BY 1, 2, 3, 4
"""

_OPENS = f"""{LISTED_EVENTS}, opens AS (
    SELECT DISTINCT country, channel, flow, user_id, event_date AS open_date
    FROM listed_events WHERE {OPENED} AND {in_march("event_date")}
)"""

SAME_DAY_ATTRIBUTION = f"""
WITH {_OPENS}, {VISITS}
SELECT opens.*, count(*) FILTER (target = 'costs') > 0 AS visited_costs,
       count(*) FILTER (target = 'pricing') > 0 AS visited_pricing
FROM opens LEFT JOIN visits ON visits.user_id = opens.user_id AND visit_date = open_date
GROUP BY ALL
"""

CONVERSION_LAG = f"""
WITH {_OPENS}, {VISITS}, openers AS (
    SELECT country, channel, flow, user_id, min(open_date) AS open_date FROM opens GROUP BY ALL
), lags AS (
    SELECT country, channel, flow, openers.user_id, min(visit_date - open_date) AS waited
    FROM openers LEFT JOIN visits ON visits.user_id = openers.user_id AND visit_date >= open_date
    GROUP BY ALL
)
SELECT country, channel, flow, lag_days, count(*) AS openers,
       count(*) FILTER (waited = lag_days) AS converted,
       {percent("count(*) FILTER (waited <= lag_days)", "count(*)")} AS cumulative_rate
FROM (SELECT *, unnest(range(8))::INT AS lag_days FROM lags) GROUP BY 1, 2, 3, 4
"""

LAST_OPEN_ATTRIBUTION = f"""
WITH {LISTED_EVENTS}, {VISITS}
SELECT visits.*, campaign_id, flow, event_date AS open_date
FROM visits
LEFT JOIN (SELECT * FROM listed_events WHERE {OPENED}) opens
  ON opens.user_id = visits.user_id AND event_date BETWEEN visit_date - 7 AND visit_date
WHERE {in_march("visit_date")}
QUALIFY row_number() OVER (
    PARTITION BY visits.user_id, visit_date, target ORDER BY event_date DESC, campaign_id
) = 1
"""

_LIFT_NUMERATOR = "opener_visitors * non_openers - non_opener_visitors * openers"

OPENER_VISIT_LIFT = f"""
WITH {_RECIPIENTS}, {VISITS}, marked AS (
    SELECT *, user_id IN (SELECT user_id FROM visits WHERE {in_march("visit_date")}) AS visited
    FROM recipients WHERE was_delivered
)
SELECT *, {percent(_LIFT_NUMERATOR, "openers * non_openers")} AS lift_points
FROM (SELECT country, channel, flow, count(*) FILTER (was_opened) AS openers,
             count(*) FILTER (was_opened AND visited) AS opener_visitors,
             count(*) FILTER (NOT was_opened) AS non_openers,
             count(*) FILTER (NOT was_opened AND visited) AS non_opener_visitors
      FROM marked GROUP BY ALL)
"""

CAMPAIGN_SAME_DAY_REVENUE = f"""
WITH {_OPENS}
SELECT country, channel, flow, count(DISTINCT opens.user_id) AS openers,
       count(DISTINCT paid.user_id) AS buyers, count(paid.user_id) AS transactions,
       sum(amount) AS revenue
FROM opens
LEFT JOIN payment_transactions paid ON paid.user_id = opens.user_id AND created_at::DATE = open_date
GROUP BY ALL
"""

DAILY_LOAD_COUNTS = """
SELECT event_date, count(*) AS input_rows, count(*) - count(event) AS rejected_rows,
       count(event) - count(DISTINCT event) AS repeated_rows, count(DISTINCT event) AS stored_rows
FROM (
    SELECT event_date,
           CASE WHEN campaign_id IS NOT NULL AND user_id IS NOT NULL AND event_date IS NOT NULL
                 AND event_type IS NOT NULL
                THEN (event_id, campaign_id, user_id, event_type) END AS event
    FROM message_events
)
GROUP BY event_date
"""

RECIPIENT_STATES = f"""
WITH {LISTED_EVENTS}
SELECT campaign_id, user_id, min(event_date) FILTER ({SENT}) AS first_sent,
       min(event_date) FILTER ({DELIVERED}) AS first_delivered,
       min(event_date) FILTER ({OPENED}) AS first_opened,
       max(event_date) FILTER ({OPENED}) AS last_opened
FROM listed_events WHERE {SENT} OR {DELIVERED} OR {OPENED} GROUP BY ALL
"""

STAGE_EVENTS = f"""
WITH {LISTED_EVENTS}
SELECT *, CASE WHEN {SENT} THEN 'sent' WHEN {DELIVERED} THEN 'delivered'
               WHEN {OPENED} THEN 'opened' END AS stage
FROM listed_events WHERE stage IS NOT NULL
"""

EXACT_REACH = f"""
SELECT span, country, channel, stage, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest([{month("event_date")}, 'all']) AS span FROM ({STAGE_EVENTS})) GROUP BY ALL
"""

RECIPIENT_OUTCOMES = f"""
WITH {LISTED_EVENTS}
SELECT campaign_id, user_id, bool_or({OPENED}) AS opened
FROM listed_events WHERE {in_march("event_date")} GROUP BY ALL HAVING bool_or({DELIVERED})
"""
