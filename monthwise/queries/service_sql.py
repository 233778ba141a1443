"""DuckDB reference SQL for the survey service queries."""

from __future__ import annotations

from monthwise.queries.shared_sql import strip_whitespace, valid_json

_BODY = valid_json("body")

SURVEY_CATALOG = f"""
WITH elements AS (
    SELECT page_offset, generate_subscripts(items, 1) AS place, unnest(items) AS item
    FROM (SELECT page_offset, json_extract({_BODY}, '$.result.elements[*]') AS items
          FROM survey_catalog_pages)
)
SELECT row_number() OVER (ORDER BY page_offset, place) AS list_no, page_offset,
       item ->> 'id' AS survey_id, item ->> 'name' AS name
FROM elements WHERE json_type(item, '$.id') = 'VARCHAR' AND json_type(item, '$.name') = 'VARCHAR'
"""

_TEXT = strip_whitespace("replace(item ->> 'questionText', '<br>', ' ')")

SURVEY_QUESTIONS = f"""
WITH entries AS (
    SELECT survey_id, generate_subscripts(ids, 1)::INT AS question_no, unnest(ids) AS question_id,
           unnest(items) AS item
    FROM (SELECT survey_id, json_keys({_BODY}, '$.result.questions') AS ids,
                 json_extract({_BODY}, '$.result.questions.*') AS items
          FROM survey_definitions)
)
SELECT survey_id, question_no, question_id, coalesce({_TEXT}, '') AS question_text,
       coalesce(item ->> '$.questionType.type', '') AS question_type,
       coalesce(item ->> '$.questionType.selector', '') AS selector
FROM entries
"""

QUESTION_ROLES = f"""
SELECT survey_id, count(question_no)::INT AS questions,
       coalesce(first(question_id ORDER BY question_id <> 'QID1', question_no), 'QID1')
           AS effort_question,
       coalesce(first(question_id ORDER BY question_no)
                    FILTER (selector IN ('ESTB', 'ESSAY') OR question_type = 'TE'), 'QID2')
           AS doubts_question,
       coalesce(last(question_id ORDER BY question_no), 'QID_X') AS awareness_question
FROM survey_definitions LEFT JOIN ({SURVEY_QUESTIONS}) USING (survey_id)
WHERE json_type({_BODY}, '$.result') = 'OBJECT' GROUP BY survey_id
"""

SUGGESTED_SURVEYS = f"""
WITH listing AS ({SURVEY_CATALOG}), shortlist AS (
    SELECT row_number() OVER (ORDER BY list_no)::INT AS suggestion_no, survey_id AS suggested_id,
           name AS suggested_name
    FROM listing WHERE regexp_matches(name, 'Pulso|Planos|Tarifas') QUALIFY suggestion_no <= 5
)
SELECT survey, survey_name, unnest((SELECT list(shortlist) FROM shortlist), recursive := true)
FROM survey_specs WHERE survey_name NOT IN (SELECT name FROM listing)
"""

DISCOVERED_SURVEYS = f"""
WITH first_listed AS (
    SELECT name AS survey_name, arg_min(survey_id, list_no) AS survey_id
    FROM ({SURVEY_CATALOG}) GROUP BY name
)
SELECT survey, survey_name, survey_id,
       CASE WHEN survey_id IS NULL THEN 'not_found'
            WHEN questions IS NULL THEN 'no_definition'
            ELSE 'ok' END AS status,
       effort_question, doubts_question,
       CASE WHEN survey = 'plan_offers' THEN awareness_question END AS awareness_question
FROM survey_specs
LEFT JOIN first_listed USING (survey_name)
LEFT JOIN ({QUESTION_ROLES}) USING (survey_id)
"""
