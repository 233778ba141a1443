"""DuckDB reference SQL for the queries that span multiple report sections."""

from __future__ import annotations

from monthwise.queries.campaigns_sql import FUNNELS
from monthwise.queries.shared_sql import (
    DELIVERED,
    LISTED_EVENTS,
    OPENED,
    SENT,
    VALID_RESPONSES,
    VISITS,
    month,
)

USER_MONTH_FACTS = f"""
WITH {LISTED_EVENTS}, {VISITS}, facts AS (
    SELECT user_id, created_at AS moment, 'payment' AS kind, amount FROM payment_transactions
    UNION ALL BY NAME
    SELECT user_id, created_at AS moment, 'ticket' AS kind FROM support_tickets
    UNION ALL BY NAME
    SELECT user_id, response_date AS moment, 'score' AS kind, score FROM nps_responses
    UNION ALL BY NAME
    SELECT usr.user_id AS user_id, ds AS moment, 'view' AS kind FROM page_tracks
    UNION ALL BY NAME
    SELECT e.user_id, event_date AS moment, campaign_id, event_type, target
    FROM listed_events e LEFT JOIN visits v ON v.user_id = e.user_id AND visit_date = event_date
)
SELECT user_id, {month("moment")} AS month, count(*) FILTER (kind = 'payment') AS transactions,
       sum(amount) AS revenue, count(*) FILTER (kind = 'ticket') AS tickets,
       count(*) FILTER (kind = 'score') AS nps_responses,
       first(score ORDER BY moment DESC, score DESC NULLS LAST) FILTER (kind = 'score')
           AS last_score,
       count(*) FILTER (kind = 'view') AS page_views,
       count(DISTINCT campaign_id) FILTER ({SENT}) AS campaigns_sent,
       count(DISTINCT campaign_id) FILTER ({DELIVERED}) AS campaigns_delivered,
       count(DISTINCT campaign_id) FILTER ({OPENED}) AS campaigns_opened,
       count(*) FILTER ({OPENED} AND target = 'costs') > 0 AS conv_costs,
       count(*) FILTER ({OPENED} AND target = 'pricing') > 0 AS conv_pricing
FROM facts WHERE user_id IS NOT NULL AND moment IS NOT NULL GROUP BY 1, 2
"""

# Two-tailed p-value: integrate the normal PDF by the midpoint rule, as DuckDB has no erf function.
_P_VALUE = """list_sum([exp(-pow(abs(z_score) + (n + 0.5) / 1000, 2) / 2) for n in range(9000)])
    / 1000 * sqrt(2 / pi())"""

RATE_CHANGES = f"""
WITH {FUNNELS}, {VALID_RESPONSES}, observed AS (
    SELECT 'nps' AS metric, NULL::VARCHAR AS survey, {month("response_date")} AS month,
           CASE WHEN score >= 9 THEN 100 WHEN score >= 7 THEN 0 ELSE -100 END AS worth
    FROM nps_responses
    UNION ALL BY NAME
    SELECT 'pct_easy' AS metric, survey, {month("started_at")} AS month,
           100 * (effort_class = 'Facil')::INT AS worth
    FROM valid_responses WHERE in_trend AND effort_class <> 'Sin clasificar'
    UNION ALL BY NAME
    SELECT metric, country, channel, flow, month,
           100 * (unnest(range(opened)) < converted)::INT AS worth
    FROM (SELECT *, unnest(['conv_costs', 'conv_pricing']) AS metric,
                 unnest([conv_costs, conv_pricing]) AS converted
          FROM funnels)
), compared AS (
    SELECT metric, survey, country, channel, flow,
           count(*) FILTER (month = '2026-03') AS observations,
           avg(worth) FILTER (month = '2026-03') AS rate,
           count(*) FILTER (month = '2026-02') AS prev_observations,
           avg(worth) FILTER (month = '2026-02') AS prev_rate,
           sqrt(var_pop(worth) * (1 / observations + 1 / prev_observations)) AS std_error,
           (rate - prev_rate) / nullif(std_error, 0) AS z_score
    FROM observed WHERE month IN ('2026-02', '2026-03')
    GROUP BY 1, 2, 3, 4, 5 HAVING count(DISTINCT month) = 2
), tested AS (
    SELECT *, {_P_VALUE} <= 0.05 * row_number() OVER (ORDER BY abs(z_score) DESC NULLS LAST)
                                 / count(z_score) OVER () AS passes
    FROM compared
)
SELECT * EXCLUDE (passes),
       coalesce(abs(z_score) >= min(abs(z_score)) FILTER (passes) OVER (), false) AS is_significant
FROM tested
"""
