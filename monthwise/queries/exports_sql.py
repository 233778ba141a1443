"""DuckDB SQL reference implementations of the export file queries.

DuckDB cannot open the export files, so these statements read pre-parsed tables: ``cells`` (one row
per response, with its file's ``suffix``), ``outlines`` (each file's ``headers`` and ``readable``
flag) and ``survey_responses`` (the rows of the CSV tabs).
"""

from __future__ import annotations

from monthwise.queries.shared_sql import (
    EFFORT_COUNTS,
    IS_FINISHED,
    IS_PREVIEW,
    MENTIONS,
    SECONDS,
    STARTED_AT,
    answer,
    percent,
    strip_whitespace,
)
from monthwise.queries.surveys_sql import RESPONSE_TIME

SHEET_RESPONSES = "SELECT * EXCLUDE (suffix) FROM cells WHERE suffix = 'csv'"

ARCHIVE_RESPONSES = f"""
SELECT file_id, row_no, survey, nullif(response_id, '') AS response_id,
       {STARTED_AT} AS started_at, {IS_FINISHED} AS is_finished,
       {IS_PREVIEW} AS is_preview, {SECONDS} AS duration_seconds,
       nullif(q1, '') AS q1, nullif(q2, '') AS q2, nullif(q2_6_text, '') AS q2_6_text,
       nullif(q3, '') AS q3
FROM cells WHERE suffix = 'zip'
"""

EXPORT_SLICE = f"""
WITH answers AS (
    SELECT file_id, row_no, response_id, started_at, unnest(['Q1', 'Q2']) AS question,
           unnest([q1, q2]) AS code
    FROM ({ARCHIVE_RESPONSES})
    WHERE survey = 'plan_offers' AND started_at BETWEEN '2026-03-01' AND '2026-03-31 23:59:59'
), labels(question, code, label) AS (
    VALUES ('Q1', '1', 'very difficult'), ('Q1', '2', 'difficult'), ('Q1', '3', 'neutral'),
           ('Q1', '4', 'easy'), ('Q1', '5', 'very easy'),
           ('Q2', '1', 'uses it'), ('Q2', '2', 'heard of it'), ('Q2', '3', 'new to it')
)
SELECT * FROM answers LEFT JOIN labels USING (question, code)
"""

LATEST_RESPONSES = f"""
SELECT survey, response_id, exported_at, file_id, row_no, start_date, status, finished,
       duration_seconds, q1, q2, q2_6_text, q3
FROM ({SHEET_RESPONSES}) JOIN survey_export_files USING (file_id, survey) WHERE response_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY survey, response_id ORDER BY exported_at DESC, file_id DESC, row_no DESC
) = 1
"""

SURVEY_FIGURES = f"""
WITH {MENTIONS}
SELECT survey, responses, easy, neutral, difficult, median_min, coalesce(found, 0) AS mentions
FROM (SELECT survey, count(row_seq) AS responses, {EFFORT_COUNTS}
      FROM survey_specs LEFT JOIN (FROM valid_responses WHERE in_month) USING (survey)
      GROUP BY survey)
JOIN (SELECT survey, median_min FROM ({RESPONSE_TIME})) USING (survey)
LEFT JOIN (SELECT survey, count(*) AS found FROM mentions GROUP BY survey) USING (survey)
"""


def _code_percent(codes):
    count_expr = f"nullif(count(*) FILTER (code IN {codes}), 0)"
    return percent(count_expr, "count(*)", half_even=True)


_CODE = strip_whitespace(answer("coalesce(effort_column, 'q1')"))

CODED_EFFORT_TREND = f"""
SELECT survey, strftime(started_at, '%Y-%m') AS month, {_code_percent(["4", "5"])} AS pct_easy,
       {_code_percent(["3"])} AS pct_neutral, {_code_percent(["1", "2"])} AS pct_difficult,
       count(*) AS responses
FROM (SELECT *, {_CODE} AS code FROM ({ARCHIVE_RESPONSES}) JOIN survey_specs USING (survey))
WHERE is_finished IS NOT false AND is_preview IS NOT true AND code IN ('1', '2', '3', '4', '5')
  AND started_at BETWEEN '2025-10-01' AND '2026-03-31 23:59:59'
GROUP BY 1, 2
"""

EXPORT_LAYOUTS = """
WITH files AS (
    SELECT file_id, survey, readable,
           (SELECT count(*) FROM cells WHERE cells.file_id = outlines.file_id) AS data_rows,
           [header FOR header IN ['StartDate', upper(effort),
                                  upper(doubts_column), upper(other_column),
                                  upper(awareness_column)]
            IF header <> '' AND NOT list_contains(headers, header)] AS absent
    FROM outlines JOIN survey_export_files USING (file_id)
    LEFT JOIN (SELECT *, coalesce(effort_column, 'q1') AS effort FROM survey_specs) USING (survey)
)
SELECT file_id, survey,
       CASE WHEN NOT readable THEN 'unreadable' WHEN data_rows = 0 THEN 'no_rows'
            WHEN absent <> [] THEN 'missing_headers' ELSE 'ok' END AS status,
       data_rows,
       CASE WHEN data_rows > 0
            THEN coalesce(array_to_string(list_sort(list_distinct(absent)), ','), '')
       END AS missing_headers
FROM files
"""

FILE_TOTALS = """
SELECT survey, count(DISTINCT file_id) AS files,
       count(DISTINCT file_id) FILTER (NOT readable) AS unreadable_files, count(row_no) AS records,
       count(DISTINCT nullif(response_id, '')) AS distinct_responses
FROM outlines JOIN survey_export_files USING (file_id) LEFT JOIN cells USING (file_id, survey)
GROUP BY survey
"""
