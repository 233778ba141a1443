"""DuckDB reference SQL for the survey response queries."""

from __future__ import annotations

from monthwise.queries.shared_sql import (
    EFFORT_COUNTS,
    IS_FINISHED,
    IS_PREVIEW,
    MENTIONS,
    STARTED_AT,
    VALID_RESPONSES,
    mentions_where,
    month,
    percent,
    strip_whitespace,
    rounded_quotient,
)

CLEAN_RESPONSES = f"""
WITH {VALID_RESPONSES}
SELECT row_seq, survey, response_id, started_at, duration_seconds, effort_answer, doubts_answer,
       other_answer
FROM valid_responses WHERE in_month
"""

RESPONSE_OUTCOMES = f"""
SELECT survey,
       CASE WHEN coalesce(sheet_tab, '') = '' THEN 'not_configured'
            WHEN NOT coalesce({IS_FINISHED}, false) THEN 'unfinished'
            WHEN {IS_PREVIEW} THEN 'preview'
            WHEN ({STARTED_AT}) IS NULL THEN 'bad_start_date'
            ELSE 'valid' END AS outcome,
       count(*) AS responses, min(row_seq) AS first_row_seq
FROM survey_responses LEFT JOIN survey_specs USING (survey) GROUP BY 1, 2
"""

_EFFORT_SHARES = f"""
    ['ene', 'feb', 'mar', 'abr', 'may', 'jun', 'jul', 'ago', 'sep', 'oct', 'nov', 'dic']
        [month[6:]::INT] AS month_label,
    {percent("nullif(easy, 0)", "responses", half_even=True)} AS pct_easy,
    {percent("nullif(neutral, 0)", "responses", half_even=True)} AS pct_neutral,
    {percent("nullif(difficult, 0)", "responses", half_even=True)} AS pct_difficult"""

CES_TREND = f"""
WITH {VALID_RESPONSES}, counts AS (
    SELECT survey, {month("started_at")} AS month, {EFFORT_COUNTS}, count(*) AS responses
    FROM valid_responses WHERE in_trend AND effort_class <> 'Sin clasificar' GROUP BY 1, 2
)
SELECT survey, month, {_EFFORT_SHARES}, responses FROM counts
"""

EFFORT_CARDS = f"""
WITH {VALID_RESPONSES}, scales(survey, classes) AS (
    VALUES ('checkout_codes', ['Dificil', 'Dificil', 'Neutro', 'Facil', 'Facil']),
           ('plan_offers', ['Dificil', 'Dificil', 'Dificil', 'Neutro', 'Facil', 'Facil', 'Facil'])
), classified AS (
    SELECT survey, {month("started_at")} AS month,
           TRY_CAST(regexp_extract({strip_whitespace("effort_answer")}, '^[1-9]$') AS INT) AS code,
           coalesce(classes[code], effort_class) AS effort_class
    FROM valid_responses LEFT JOIN scales USING (survey)
    WHERE in_trend AND coalesce(effort_column, 'q1') IN ('q1', 'q2', 'q2_6_text', 'q3')
), counts AS (
    SELECT survey, month, {EFFORT_COUNTS}, count(*) AS responses
    FROM classified WHERE effort_class <> 'Sin clasificar' GROUP BY 1, 2
)
SELECT dense_rank() OVER (ORDER BY display_order, survey)::INT AS card_no, survey, month,
       {_EFFORT_SHARES}, coalesce(responses, 0) AS responses,
       CASE WHEN month IS NOT NULL THEN 'ok'
            WHEN coalesce(sheet_tab, '') = '' THEN 'not_configured'
            WHEN survey NOT IN (SELECT survey FROM classified) THEN 'no_responses'
            ELSE 'no_valid_answers' END AS status
FROM survey_specs LEFT JOIN counts USING (survey)
"""

EFFORT_LABEL_CLASSES = f"""
WITH {VALID_RESPONSES}
SELECT survey, effort_answer AS label, effort_class, count(*) AS responses
FROM valid_responses GROUP BY ALL
"""


def _micros_to_minutes(micros: str, divisor: str = "1") -> str:
    return f"{rounded_quotient(micros, f'{divisor} * 6000000', half_even=True)}::DOUBLE / 10"


RESPONSE_TIME = f"""
WITH {VALID_RESPONSES}, timed AS (
    SELECT survey, row_seq, duration_seconds, (seconds * 1e6)::BIGINT AS micros
    FROM valid_responses WHERE in_month
)
SELECT survey, display_order, {_micros_to_minutes("sum(micros)", "count(micros)")} AS mean_min,
       {_micros_to_minutes("median(micros) * 2", "2")} AS median_min, {_micros_to_minutes("min(micros)")} AS min_min,
       {_micros_to_minutes("max(micros)")} AS max_min, count(micros) AS responses,
       CASE WHEN coalesce(sheet_tab, '') = '' THEN 'not_configured'
            WHEN count(row_seq) = 0 THEN 'no_responses'
            WHEN count(duration_seconds) = 0 THEN 'no_duration_data'
            WHEN count(micros) = 0 THEN 'no_valid_answers'
            ELSE 'ok' END AS status
FROM survey_specs LEFT JOIN timed USING (survey) GROUP BY survey, display_order, sheet_tab
"""

AWARENESS = f"""
WITH {VALID_RESPONSES}, answers AS (
    SELECT {strip_whitespace("awareness_answer")} AS answer, count(*) AS responses,
           sum(count(*)) OVER () AS everything
    FROM valid_responses WHERE in_month AND survey = 'plan_offers' AND length(answer) > 1 GROUP BY 1
)
SELECT row_number() OVER (ORDER BY responses DESC, answer)::INT AS rank_no, answer, responses,
       {percent("responses", "everything", half_even=True)} AS pct_total
FROM answers
"""

SURVEY_COVERAGE = f"""
WITH {MENTIONS}, figures AS (
    SELECT survey, 'effort' AS metric, count(*) AS considered, 1 AS timed,
           count(*) FILTER (effort_class <> 'Sin clasificar') AS used
    FROM valid_responses WHERE in_trend GROUP BY survey
    UNION ALL
    SELECT survey, 'duration', count(*), count(duration_seconds), count(seconds)
    FROM valid_responses WHERE in_month GROUP BY survey
    UNION ALL
    SELECT survey, 'doubts', count(DISTINCT row_seq), 1, count(mention)
    FROM valid_responses LEFT JOIN mentions USING (survey, row_seq) WHERE in_month GROUP BY survey
)
SELECT survey, metric, coalesce(considered, 0) AS valid_responses, coalesce(used, 0) AS usable,
       CASE WHEN coalesce(sheet_tab, '') = '' THEN 'not_configured'
            WHEN considered IS NULL THEN 'no_responses'
            WHEN used > 0 THEN 'ok'
            WHEN metric = 'doubts' THEN 'no_text'
            WHEN timed = 0 THEN 'no_duration_data'
            ELSE 'no_valid_answers' END AS status
FROM (SELECT *, unnest(['effort', 'duration', 'doubts']) AS metric FROM survey_specs)
LEFT JOIN figures USING (survey, metric)
"""

CHART_SERIES = f"""
SELECT 'line' AS chart, survey AS card, point_no, month_label AS label,
       unnest(['pct_easy', 'pct_neutral', 'pct_difficult']) AS series,
       unnest([pct_easy, pct_neutral, pct_difficult]) AS value
FROM (SELECT *, row_number() OVER (PARTITION BY survey ORDER BY month)::INT AS point_no
      FROM ({CES_TREND}))
UNION ALL
SELECT 'doughnut', 'awareness', rank_no, answer, 'responses', responses FROM ({AWARENESS})
UNION ALL
SELECT 'bar_horizontal', 'response_time', row_number() OVER (ORDER BY display_order, survey)::INT,
       survey, 'mean_min', mean_min
FROM ({RESPONSE_TIME})
"""

SORTED_DURATIONS = f"""
WITH {VALID_RESPONSES}
SELECT survey, {month("started_at")} AS month, list(seconds ORDER BY seconds) AS durations
FROM valid_responses WHERE seconds IS NOT NULL GROUP BY ALL
"""

_WITHIN_REPORT_MONTH = "started_at <= last_day(started_at) + INTERVAL 86399 SECOND"
_MEDIAN_MICROS = f"median((seconds * 1e6)::BIGINT) FILTER ({_WITHIN_REPORT_MONTH})"

MONTHLY_SURVEY_FIGURES = f"""
WITH {mentions_where(_WITHIN_REPORT_MONTH)}
SELECT * EXCLUDE (unclassified) FROM (
    SELECT survey, {month("started_at")} AS month, count(*) AS responses, {EFFORT_COUNTS},
           {_micros_to_minutes(f"{_MEDIAN_MICROS} * 2", "2")} AS median_min,
           coalesce(sum(raised), 0)::BIGINT AS mentions
    FROM valid_responses
    LEFT JOIN (SELECT row_seq, count(*) AS raised FROM mentions GROUP BY 1) USING (row_seq)
    GROUP BY 1, 2)
"""
