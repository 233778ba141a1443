"""DuckDB SQL reference implementations of the doubt and comment queries."""

from __future__ import annotations

from monthwise.queries.shared_sql import (
    EFFORT_COUNTS,
    MENTIONS,
    VALID_RESPONSES,
    fold_to_ascii,
    percent,
    strip_whitespace,
    valid_json,
)

FOLDED_COMMENTS = f"""
SELECT row_seq, survey, {fold_to_ascii("q3")} AS folded FROM survey_responses WHERE q3 <> ''
"""

NUMBERED_MENTIONS = f"WITH {MENTIONS} SELECT * FROM mentions"

_THEMED_MENTIONS = f"""{MENTIONS}, themed AS (
    SELECT *, CASE WHEN regexp_matches(plain, 'taxa|tarifa') THEN 'fees'
                   WHEN regexp_matches(plain, 'prazo|saldo') THEN 'payout'
                   WHEN regexp_matches(plain, 'imposto|fiscal') THEN 'taxes'
                   WHEN regexp_matches(plain, 'frete|entrega') THEN 'shipping'
                   WHEN regexp_matches(plain, 'parcel|juros') THEN 'instalments'
                   WHEN regexp_matches(plain, 'tela|botao') THEN 'usability'
                   ELSE 'other' END AS theme
    FROM (SELECT *, {fold_to_ascii("mention")} AS plain FROM mentions)
)"""

_STATUSES = """statuses AS (
    SELECT survey, display_order, count(mention) AS total,
           CASE WHEN coalesce(sheet_tab, '') = '' THEN 'not_configured'
                WHEN survey NOT IN (SELECT survey FROM valid_responses WHERE in_month)
                    THEN 'no_responses'
                WHEN count(mention) = 0 THEN 'no_text'
                ELSE 'ok' END AS status
    FROM survey_specs LEFT JOIN mentions USING (survey) GROUP BY survey, display_order, sheet_tab
)"""

DOUBT_MENTION_TOTALS = f"""
WITH {MENTIONS}, {_STATUSES}
SELECT survey, display_order, CASE WHEN status <> 'not_configured' THEN total END AS responses,
       CASE WHEN status = 'ok' THEN 100::DOUBLE END AS pct_total, status
FROM statuses
"""

DOUBT_THEMES = f"""
WITH {_THEMED_MENTIONS}, {_STATUSES}
SELECT survey, theme, CASE WHEN status <> 'not_configured' THEN count(theme) END AS responses,
       {percent("count(theme)", "total", half_even=True)} AS pct_total, status
FROM statuses LEFT JOIN themed USING (survey) GROUP BY survey, theme, total, status
"""

EFFORT_BY_THEME = f"""
WITH {_THEMED_MENTIONS}
SELECT *, {percent("difficult", "easy + neutral + difficult", half_even=True)} AS pct_difficult
FROM (SELECT survey, theme, count(*) AS responses, {EFFORT_COUNTS}
      FROM (SELECT DISTINCT row_seq, theme FROM themed) JOIN valid_responses USING (row_seq)
      GROUP BY ALL)
"""

CHOICE_DISTRIBUTION = f"""
WITH {MENTIONS}, totals AS (
    SELECT survey, count(*) AS ticks, count(DISTINCT row_seq) AS people
    FROM mentions WHERE source = 'choice' GROUP BY survey
)
SELECT survey, mention AS choice, count(*) AS mentions, count(DISTINCT row_seq) AS responses,
       {percent("count(*)", "ticks", half_even=True)} AS pct_mentions,
       {percent("count(DISTINCT row_seq)", "people", half_even=True)} AS pct_responses
FROM mentions JOIN totals USING (survey) WHERE source = 'choice'
GROUP BY survey, mention, ticks, people
"""

PROMPT_BATCHES = f"""
WITH {MENTIONS}
SELECT survey, count(*) AS total_mentions, least(count(*), 300)::INT AS batch_mentions,
       string_agg('- ' || mention, chr(10) ORDER BY mention_no) FILTER (mention_no <= 300)
           AS batch_text
FROM mentions GROUP BY survey
"""

BATCH_THEMES = f"""
WITH {_THEMED_MENTIONS}, counts AS (
    SELECT survey, theme, count(*) AS responses, sum(count(*)) OVER (PARTITION BY survey) AS batch
    FROM themed WHERE mention_no <= 300 GROUP BY survey, theme
)
SELECT survey,
       row_number() OVER (PARTITION BY survey ORDER BY responses DESC, theme)::INT AS element_no,
       theme, responses, {percent("responses", "batch", half_even=True)} AS pct_total
FROM counts
"""

_REPLY_JSON_ARRAY = valid_json(r"regexp_extract(reply_text, '(?s)\[.*\]')")

REPLY_THEMES = f"""
WITH elements AS (
    SELECT reply_id, generate_subscripts(items, 1) AS element_no, unnest(items) AS item
    FROM (SELECT reply_id, json_extract({_REPLY_JSON_ARRAY}, '$[*]') AS items FROM theme_replies)
), typed AS (
    SELECT *, json_type(item, '$.categoria') AS name_type,
           json_type(item, '$.cantidad') AS count_type,
           json_type(item, '$.porcentaje') AS share_type
    FROM elements
), readable AS (
    SELECT reply_id FROM theme_replies WHERE {_REPLY_JSON_ARRAY} IS NOT NULL
    EXCEPT
    SELECT reply_id FROM typed
    WHERE json_type(item) <> 'OBJECT' OR name_type NOT IN ('NULL', 'VARCHAR')
       OR count_type NOT IN ('NULL', 'BIGINT', 'UBIGINT')
       OR share_type NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
), themes AS (
    SELECT reply_id, element_no,
           if(name_type IS NULL, '', item ->> 'categoria') AS theme,
           if(count_type IS NULL, 0, TRY_CAST(item ->> 'cantidad' AS BIGINT)) AS responses,
           if(share_type IS NULL, 0, TRY_CAST(item ->> 'porcentaje' AS DOUBLE)) AS pct_total
    FROM typed JOIN readable USING (reply_id)
)
SELECT reply_id, survey, coalesce(element_no, 0)::INT AS element_no, theme, responses, pct_total,
       CASE WHEN themes.element_no IS NOT NULL THEN 'ok'
            WHEN reply_id IN (SELECT reply_id FROM readable) THEN 'empty'
            ELSE 'unreadable' END AS status
FROM theme_replies LEFT JOIN themes USING (reply_id)
"""

REPLY_AUDIT = f"""
WITH counts AS (
    SELECT reply_id, count(*) FILTER (status = 'ok')::INT AS themes,
           coalesce(sum(responses), 0)::BIGINT AS counted,
           count(DISTINCT nullif(theme, '')) AS names
    FROM ({REPLY_THEMES}) WHERE status <> 'unreadable' GROUP BY reply_id
)
SELECT reply_id, survey, mentions_sent, themes, counted,
       CASE WHEN themes IS NULL THEN 'unreadable'
            WHEN themes NOT BETWEEN 5 AND 8 THEN 'theme_count'
            WHEN names < themes THEN 'theme_names'
            WHEN counted <> mentions_sent THEN 'count_mismatch'
            ELSE 'ok' END AS verdict
FROM theme_replies LEFT JOIN counts USING (reply_id)
"""

MONTH_COMMENTS = f"""
WITH {VALID_RESPONSES}
SELECT row_seq, survey, coded_theme
FROM valid_responses WHERE in_month AND length({strip_whitespace("q3")}) > 5
"""


def build_keyword_themes_card_sql(is_readable: str = "true") -> str:
    """Build the keyword themes card SQL, treating replies matching ``is_readable`` as parseable."""
    return f"""
WITH {_THEMED_MENTIONS}, {_STATUSES}, judged AS (
    SELECT survey, batch_no,
           CASE WHEN {is_readable}
                 AND count(DISTINCT theme) OVER (PARTITION BY survey, batch_no) BETWEEN 5 AND 8
                THEN theme END AS theme
    FROM (SELECT *, (mention_no + 299) // 300 AS batch_no FROM themed)
)
SELECT survey, theme, CASE WHEN status <> 'not_configured' THEN count(batch_no) END AS responses,
       {percent("count(batch_no)", "total", half_even=True)} AS pct_total,
       count(DISTINCT batch_no) AS batches,
       CASE WHEN total > 0 AND theme IS NULL THEN 'rejected' ELSE status END AS status
FROM statuses LEFT JOIN judged USING (survey) GROUP BY survey, theme, total, statuses.status
"""


KEYWORD_THEMES_CARD = build_keyword_themes_card_sql()
