"""DuckDB SQL reference implementations of the ticket and NPS queries."""

from __future__ import annotations

from monthwise.queries.shared_sql import (
    NPS,
    NPS_CLASSES,
    in_march,
    month,
    percent,
    rounded_quotient,
)

TICKETS_BY_REASON = f"""
WITH reasons AS (
    SELECT reason, count(*) AS tickets, sum(count(*)) OVER () AS everything,
           sum(millionths) AS total, count(millionths) AS resolved
    FROM (SELECT reason, TRY_CAST(resolution_time_hours * 1e6 AS HUGEINT) AS millionths
          FROM support_tickets WHERE {in_march("created_at")})
    GROUP BY reason
)
SELECT row_number() OVER (ORDER BY tickets DESC, reason NULLS FIRST)::INT AS rank_no, reason,
       tickets, {percent("tickets", "everything", 2)} AS pct_total,
       {rounded_quotient("total", "resolved * 100000")}::DOUBLE / 10 AS avg_resolution_hours
FROM reasons
"""

NPS_OF_MONTH = f"""
SELECT responses, {percent("promoters", "responses")} AS pct_promoters,
       {percent("passives", "responses")} AS pct_passives,
       {percent("detractors", "responses")} AS pct_detractors, {NPS}
FROM (SELECT {NPS_CLASSES} FROM nps_responses WHERE {in_march("response_date")})
"""

NPS_MOM = f"""
WITH points AS (
    SELECT {month("response_date")} AS month,
           CASE WHEN score >= 9 THEN 1 WHEN score >= 7 THEN 0 ELSE -1 END AS point
    FROM nps_responses
), counts AS (
    SELECT count(*) FILTER (month = '2026-03') AS responses,
           sum(point) FILTER (month = '2026-03') AS net,
           count(*) FILTER (month = '2026-02') AS prev_responses,
           sum(point) FILTER (month = '2026-02') AS prev_net
    FROM points
)
SELECT responses, {percent("net", "responses")} AS nps,
       prev_responses, {percent("prev_net", "prev_responses")} AS prev_nps,
       {percent("net * prev_responses - prev_net * responses", "responses * prev_responses")}
           AS nps_change
FROM counts
"""

NPS_BY_TICKET_REASON = f"""
WITH answers AS MATERIALIZED (
    SELECT row_number() OVER () AS answer_no, * FROM nps_responses WHERE {in_march("response_date")}
), contacts AS (
    SELECT DISTINCT answer_no, score, ticket_id IS NOT NULL AS had_ticket, reason
    FROM answers
    LEFT JOIN support_tickets tickets
      ON tickets.user_id = answers.user_id
     AND created_at BETWEEN response_date - INTERVAL 30 DAY AND response_date
)
SELECT had_ticket, reason, responses, promoters, detractors, {NPS}
FROM (SELECT had_ticket, reason, {NPS_CLASSES} FROM contacts GROUP BY ALL)
"""


def _build_scorecard_sql(
    payments_table: str, tickets_table: str, responses_table: str
) -> str:
    return f"""
WITH paid AS (
    SELECT date_trunc('month', created_at) AS first_day, count(*) AS payments,
           sum(amount) AS revenue
    FROM {payments_table} WHERE created_at IS NOT NULL GROUP BY 1
), asked AS (
    SELECT date_trunc('month', created_at) AS first_day, count(*) AS cases
    FROM {tickets_table} WHERE created_at IS NOT NULL GROUP BY 1
), scored AS (
    SELECT date_trunc('month', response_date) AS first_day, {NPS_CLASSES}
    FROM {responses_table} WHERE response_date IS NOT NULL GROUP BY 1
), earlier AS (
    SELECT first_day + INTERVAL 1 MONTH AS first_day, revenue AS previous FROM paid
)
SELECT {month("first_day")} AS month, coalesce(payments, 0) AS transactions, revenue,
       {percent("(revenue - previous) * 100", "previous * 100")} AS revenue_growth,
       coalesce(cases, 0) AS tickets,
       {percent("coalesce(cases, 0) * 10", "payments")} AS tickets_per_thousand,
       coalesce(responses, 0) AS nps_responses, {NPS}
FROM paid FULL JOIN asked USING (first_day) FULL JOIN scored USING (first_day)
LEFT JOIN earlier USING (first_day)
"""


KPI_HISTORY = _build_scorecard_sql(
    "payment_transactions", "support_tickets", "nps_responses"
)

TICKET_RECORDS = """
SELECT day, reason, to_json({'day': day, 'reason': reason, 'tickets': tickets})::VARCHAR AS record
FROM (SELECT created_at::DATE AS day, reason, count(*) AS tickets FROM support_tickets GROUP BY ALL)
"""

CURRENT_TICKETS = """
SELECT * FROM support_tickets
QUALIFY row_number() OVER (
    PARTITION BY ticket_id
    ORDER BY loaded_at DESC, resolution_time_hours DESC NULLS LAST, reason DESC NULLS LAST,
             created_at DESC NULLS LAST, user_id DESC NULLS LAST
) = 1
"""

TICKET_RESOLUTION_TIMES = f"""
SELECT reason, count(*) AS tickets, count(*) - count(resolution_time_hours) AS still_open,
       60 * median(resolution_time_hours)
           FILTER (resolution_time_hours >= 0 AND isfinite(resolution_time_hours)) AS median_minutes
FROM ({CURRENT_TICKETS}) WHERE {in_march("created_at")} GROUP BY reason
"""

REDELIVERY_IMPACT = f"""
WITH paid_once AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM payment_transactions),
     asked_once AS ({CURRENT_TICKETS}),
     scored_once AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM nps_responses)
SELECT month, reported.transactions, coalesce(once.transactions, 0) AS transactions_once,
       reported.revenue, once.revenue AS revenue_once,
       reported.tickets, coalesce(once.tickets, 0) AS tickets_once,
       reported.nps, once.nps AS nps_once
FROM ({KPI_HISTORY}) reported
LEFT JOIN ({_build_scorecard_sql("paid_once", "asked_once", "scored_once")}) once USING (month)
"""

DETRACTOR_EXAMPLES = """
WITH happenings AS (
    SELECT user_id, created_at::DATE AS day, 'ticket' AS kind FROM support_tickets
    UNION ALL
    SELECT user_id, created_at::DATE, 'slow' FROM support_tickets
    WHERE isfinite(resolution_time_hours) AND resolution_time_hours > 48
    UNION ALL
    SELECT user_id, event_date, 'open' FROM message_events WHERE event_type = 'open'
), examples AS (
    SELECT score, (SELECT coalesce(list(DISTINCT kind), []) FROM happenings
                   WHERE user_id = answer.user_id AND response_date::DATE - day BETWEEN 1 AND 30)
                  AS recent
    FROM nps_responses answer WHERE user_id IS NOT NULL AND response_date IS NOT NULL
)
SELECT true AS intercept, 'ticket' IN recent AS had_ticket, 'slow' IN recent AS slow_ticket,
       'open' IN recent AS opened_message, coalesce(score < 7, true) AS is_detractor
FROM examples
"""

_TICKET_SPANS = f"""spans AS (
    SELECT reason, created_at::DATE AS created,
           CASE WHEN isfinite(resolution_time_hours)
                THEN created_at + to_seconds(round(greatest(resolution_time_hours, 0) * 3600))
           END::DATE AS closed
    FROM ({CURRENT_TICKETS})
)"""

TICKET_BACKLOG = f"""
WITH {_TICKET_SPANS}
SELECT day, reason, count(*) FILTER (created = day) AS opened,
       count(*) FILTER (closed = day) AS resolved,
       count(*) FILTER (closed IS DISTINCT FROM day) AS backlog,
       avg(day - created) FILTER (closed IS DISTINCT FROM day) AS mean_age_days
FROM (SELECT range::DATE AS day FROM range(DATE '2025-10-01', DATE '2026-04-01', INTERVAL 1 DAY))
JOIN spans ON day >= created AND coalesce(closed >= day, true) GROUP BY day, reason
"""

TICKET_BACKLOG_AGES = f"""
WITH {_TICKET_SPANS}, bands(min_age_days, max_age_days) AS (
    VALUES (0, 0), (1, 2), (3, 6), (7, 29), (30, NULL)
)
SELECT day, reason, min_age_days, max_age_days, count(*) AS backlog,
       100 * backlog / sum(backlog) OVER (PARTITION BY day, reason) AS pct_of_backlog
FROM (SELECT range::DATE AS day FROM range(DATE '2025-10-01', DATE '2026-04-01', INTERVAL 1 DAY))
JOIN spans ON day >= created AND coalesce(closed > day, true)
JOIN bands ON day - created >= min_age_days AND coalesce(day - created <= max_age_days, true)
GROUP BY day, reason, min_age_days, max_age_days
"""
