"""DuckDB reference SQL for the page view queries."""

from __future__ import annotations

from monthwise.queries.shared_sql import (
    STEP,
    VISITS,
    in_march,
    month,
    percent,
    build_sessions_sql,
)

PAGE_VISITS = f"WITH {VISITS} SELECT * FROM visits WHERE {in_march('visit_date')}"

PRICING_STEP_COUNTS = f"""
SELECT {STEP} AS step, count(*) AS views, count(DISTINCT usr.user_id) AS users
FROM page_tracks WHERE {in_march("ds")} AND path = '/pricing' GROUP BY 1
"""

SECTION_BEHAVIOUR = f"""
WITH views AS (
    SELECT DISTINCT track_id, usr.user_id AS user_id, tracked_at, path,
           lower(split_part(split_part(path, '/', 2), '?', 1)) AS section
    FROM page_tracks
    WHERE {in_march("ds")} AND usr.user_id IS NOT NULL AND tracked_at IS NOT NULL
      AND starts_with(path, '/') AND section <> ''
), {build_sessions_sql("user_id, section")}
SELECT section, count(DISTINCT user_id) AS users, sum(views)::BIGINT AS views, count(*) AS sessions,
       avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS avg_session_seconds,
       100 * count(*) FILTER (sessions.views = 1) / count(*) AS bounce_rate
FROM sessions GROUP BY section
"""

VISITOR_RETENTION = f"""
WITH activity AS (
    SELECT DISTINCT usr.user_id AS user_id, date_trunc('month', ds) AS active
    FROM page_tracks WHERE usr.user_id IS NOT NULL AND ds IS NOT NULL
), cohorts AS (
    SELECT user_id, min(active) AS cohort, count(*) OVER (PARTITION BY min(active)) AS cohort_users
    FROM activity GROUP BY user_id
)
SELECT {month("cohort")} AS cohort_month, date_diff('month', cohort, active)::INT AS months_since,
       cohort_users, count(*) AS active_users, {percent("count(*)", "cohort_users")} AS retention
FROM activity JOIN cohorts USING (user_id) GROUP BY 1, 2, 3
"""

VISITOR_IDENTITY_GROUPS = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT usr.user_id AS user_id, nullif(usr.device_id, '') AS device_id
    FROM page_tracks WHERE usr.user_id IS NOT NULL
), reachable(user_id, member) AS (
    SELECT user_id, user_id FROM uses
    UNION
    SELECT reachable.user_id, theirs.user_id
    FROM reachable
    JOIN uses mine ON mine.user_id = member
    JOIN uses theirs ON theirs.device_id = mine.device_id
)
SELECT reachable.user_id, min(member) AS group_id, count(DISTINCT member) AS group_users,
       count(DISTINCT device_id) AS group_devices
FROM reachable JOIN uses ON uses.user_id = member GROUP BY 1
"""

PAGE_MOVES = f"""
WITH views AS (
    SELECT DISTINCT usr.user_id AS user_id, tracked_at, track_id, path FROM page_tracks
    WHERE {in_march("ds")} AND usr.user_id IS NOT NULL AND tracked_at IS NOT NULL
      AND path IS NOT NULL
), steps AS (
    SELECT path, CASE WHEN lead(tracked_at) OVER timeline <= tracked_at + INTERVAL 30 MINUTE
                      THEN lead(path) OVER timeline END AS next_path
    FROM views WINDOW timeline AS (PARTITION BY user_id ORDER BY tracked_at, track_id, path)
)
SELECT path, next_path, count(*) AS moves FROM steps GROUP BY ALL
"""

EXACT_ROLLING_VISITORS = f"""
WITH {VISITS}
SELECT target, day, count(DISTINCT user_id) AS visitors
FROM (SELECT DISTINCT target, visit_date AS day FROM visits) JOIN visits USING (target)
WHERE visit_date BETWEEN day - 29 AND day GROUP BY ALL
"""

EXACT_PATH_VIEWS = f"""
SELECT {month("ds")} AS month, path, count(*) AS views
FROM page_tracks WHERE ds IS NOT NULL AND path IS NOT NULL GROUP BY ALL
"""

ORDERED_FUNNEL = f"""
WITH RECURSIVE steps(step_no, path) AS (
    VALUES (1, '/simulator'), (2, '/simulator/result'), (3, '/pricing'), (4, '/pricing/confirm')
), views AS (
    SELECT usr.user_id AS user_id, step_no, tracked_at FROM page_tracks JOIN steps USING (path)
    WHERE {in_march("ds")} AND usr.user_id IS NOT NULL AND tracked_at IS NOT NULL
), chains(user_id, step_no, began, ended) AS (
    SELECT user_id, 1, tracked_at, tracked_at FROM views WHERE step_no = 1
    UNION
    SELECT user_id, views.step_no, began, tracked_at FROM chains JOIN views USING (user_id)
    WHERE views.step_no = chains.step_no + 1
      AND tracked_at > ended AND tracked_at <= began + INTERVAL 24 HOUR
), shortest AS (
    SELECT user_id, step_no, min(epoch_us(ended) - epoch_us(began)) AS micros
    FROM chains GROUP BY ALL
)
SELECT step_no, path, count(user_id) AS users,
       100 * users / nullif(max(users) OVER (), 0) AS pct_of_first,
       median(micros) / 1e6 AS median_seconds
FROM steps LEFT JOIN shortest USING (step_no) GROUP BY step_no, path
"""

JOURNEY_FUNNEL_TREND = f"""
WITH RECURSIVE deeds(user_id, step_no, moment) AS (
    SELECT usr.user_id, 1, tracked_at FROM page_tracks WHERE path = '/simulator'
    UNION ALL
    SELECT usr.user_id, 2, tracked_at FROM page_tracks WHERE path = '/pricing'
    UNION ALL
    SELECT user_id, 3, created_at FROM payment_transactions WHERE amount > 0
), chains(user_id, step_no, began, ended) AS (
    SELECT user_id, 1, moment, moment FROM deeds WHERE step_no = 1 AND user_id IS NOT NULL
    UNION
    SELECT user_id, deeds.step_no, began, moment FROM chains JOIN deeds USING (user_id)
    WHERE deeds.step_no = chains.step_no + 1
      AND moment > ended AND moment <= began + INTERVAL 14 DAY
), shortest AS (
    SELECT {month("began")} AS start_month, user_id, step_no,
           min(epoch_us(ended) - epoch_us(began)) AS micros
    FROM chains GROUP BY ALL
), grid AS (
    SELECT {month("range")} AS start_month, step_no, step
    FROM range(DATE '2025-10-01', DATE '2026-04-01', INTERVAL 1 MONTH),
         (VALUES (1, 'simulated'), (2, 'saw prices'), (3, 'paid')) steps(step_no, step)
)
SELECT start_month, step_no, step, count(user_id) AS users,
       100 * users / nullif(first(users) OVER funnel, 0) AS pct_of_first,
       100 * users / nullif(lag(users) OVER funnel, 0) AS pct_of_previous,
       median(micros) / 1e6 AS median_seconds
FROM grid LEFT JOIN shortest USING (start_month, step_no) GROUP BY start_month, step_no, step
WINDOW funnel AS (PARTITION BY start_month ORDER BY step_no)
"""
