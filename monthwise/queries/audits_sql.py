"""DuckDB reference SQL for the audit queries."""

from __future__ import annotations

from monthwise.queries.shared_sql import VALID_RESPONSES, month, percent

_LOADED_ROWS = """loaded(source, id, moment, user_id, loaded_at) AS (
    SELECT 'message_events', event_id, event_date, user_id, loaded_at FROM message_events
    UNION ALL
    SELECT 'page_tracks', track_id, ds, usr.user_id, loaded_at FROM page_tracks
    UNION ALL
    SELECT 'payment_transactions', transaction_id, created_at, user_id, loaded_at
    FROM payment_transactions
    UNION ALL
    SELECT 'support_tickets', ticket_id, created_at, user_id, loaded_at FROM support_tickets
    UNION ALL
    SELECT 'nps_responses', nps_id, response_date, user_id, loaded_at FROM nps_responses
)"""

SOURCE_QUALITY = f"""
WITH {_LOADED_ROWS}
SELECT source, {month("moment")} AS month, count(*) AS row_count,
       count(*) - count(DISTINCT id) AS repeated_ids, count(*) - count(user_id) AS null_users,
       count(*) FILTER (loaded_at >= date_trunc('month', moment) + INTERVAL 1 MONTH) AS late_rows,
       max(loaded_at) AS last_loaded_at
FROM loaded GROUP BY 1, 2
"""

USER_KEY_MATCH = f"""
WITH messaged AS (
    SELECT DISTINCT {month("event_date")} AS month, user_id, 1 AS in_messages
    FROM message_events WHERE event_date IS NOT NULL AND user_id IS NOT NULL
), tracked AS (
    SELECT DISTINCT {month("ds")} AS month, usr.user_id AS user_id, 1 AS in_tracks
    FROM page_tracks WHERE ds IS NOT NULL AND usr.user_id IS NOT NULL
)
SELECT *, {percent("shared_users", "message_users")} AS pct_matched
FROM (SELECT month, count(in_messages) AS message_users, count(in_tracks) AS track_users,
             count(in_messages + in_tracks) AS shared_users
      FROM messaged FULL JOIN tracked USING (month, user_id) GROUP BY month)
"""

LOAD_COMPLETENESS = f"""
WITH {_LOADED_ROWS}, runs AS (
    SELECT *, unnest([0, 1, 2, 3, 5, 7, 14, 30, 45]) AS days_waited
    FROM loaded WHERE moment IS NOT NULL
)
SELECT *, {percent("loaded", "row_count", 2)} AS pct_loaded
FROM (SELECT source, {month("moment")} AS month, days_waited,
             count(*) FILTER (loaded_at < last_day(moment) + 1 + days_waited) AS loaded,
             count(*) AS row_count
      FROM runs GROUP BY 1, 2, 3)
"""

REPEATED_RESPONSES = f"""
WITH {VALID_RESPONSES}, copies AS (
    SELECT survey, {month("started_at")} AS month, coalesce(response_id, '') AS id,
           row_number() OVER (PARTITION BY survey, month, id) AS copy_no
    FROM valid_responses
)
SELECT *, {percent("repeats", "responses")} AS pct_repeats
FROM (SELECT survey, month, count(*) AS responses, count(*) FILTER (id = '') AS without_id,
             count(*) FILTER (id <> '' AND copy_no > 1) AS repeats
      FROM copies GROUP BY ALL)
"""

PUBLISH_GATE = f"""
WITH {_LOADED_ROWS}, delays AS (
    SELECT source, {month("moment")} AS month, loaded_at::DATE - last_day(moment) AS delay,
           DATE '2026-04-18' - last_day(moment) AS age
    FROM loaded WHERE moment IS NOT NULL AND loaded_at < '2026-04-19'
), reached AS (
    SELECT source, days, count(*) FILTER (age >= 45 AND delay <= days) AS had,
           nullif(count(*) FILTER (age >= 45), 0) AS pooled
    FROM (SELECT *, unnest(range(46)) AS days FROM delays) GROUP BY ALL
), waits AS (
    SELECT source, coalesce(min(days) FILTER (100 * had >= 99 * pooled), 45)::INT AS first_wait,
           coalesce(min(days) FILTER (1000 * had >= 999 * pooled), 45)::INT AS rerun_wait
    FROM reached GROUP BY source
)
SELECT source, month, count(*) AS row_count, count(*) FILTER (delay <= first_wait) AS rows_in_time,
       first_wait, rerun_wait,
       CASE WHEN age >= (SELECT max(rerun_wait) FROM waits) THEN 'final'
            WHEN age >= (SELECT max(first_wait) FROM waits) THEN 'publish'
            ELSE 'wait' END AS decision
FROM delays JOIN waits USING (source) GROUP BY source, month, age, first_wait, rerun_wait
"""

VOLUME_ALERTS = f"""
WITH {_LOADED_ROWS}, counts AS (
    SELECT source, moment::DATE AS day, count(*) AS n FROM loaded GROUP BY ALL
), weeks AS (
    SELECT sources.source, days.day::DATE AS day, list(coalesce(n, 0) ORDER BY back) AS counted
    FROM unnest(['message_events', 'page_tracks', 'payment_transactions', 'support_tickets',
                 'nps_responses']) sources(source)
    CROSS JOIN range(DATE '2025-10-01', DATE '2026-04-01', INTERVAL 1 DAY) days(day)
    CROSS JOIN range(0, 57, 7) backs(back)
    LEFT JOIN counts ON counts.source = sources.source AND counts.day = days.day::DATE - back::INT
    GROUP BY 1, 2
)
SELECT source, day, row_count, expected,
       greatest(1, expected / 8, sqrt(expected),
                1.4826 * list_median([abs(past - expected) for past in history])) AS spread,
       (row_count - expected) / spread AS score,
       CASE WHEN row_count = 0 AND list_min(history) > 0 THEN 'missing'
            WHEN score < -4 THEN 'low' WHEN score > 4 THEN 'high' ELSE 'ok' END AS alert
FROM (SELECT *, counted[1] AS row_count, counted[2:] AS history, list_median(history) AS expected
      FROM weeks)
"""
