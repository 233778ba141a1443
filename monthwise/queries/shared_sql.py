"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference SQL targets March 2026 and favors readability over performance. It reuses nothing
from the Spark code, so the two implementations can be validated against each other.
"""

from __future__ import annotations

SENT = "event_type IN ('create', 'processed')"
DELIVERED = "event_type IN ('shown', 'delivered')"
OPENED = "event_type = 'open'"

STAGE_USERS = f"""
    count(DISTINCT user_id) FILTER ({SENT}) AS sent,
    count(DISTINCT user_id) FILTER ({DELIVERED}) AS delivered,
    count(DISTINCT user_id) FILTER ({OPENED}) AS opened"""

NPS_CLASSES = """
    count(*) AS responses,
    count(*) FILTER (score >= 9) AS promoters,
    count(*) FILTER (score IN (7, 8)) AS passives,
    count(*) FILTER (score < 7 OR score IS NULL) AS detractors"""


def in_march(column: str) -> str:
    return f"{column}::DATE BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'"


def month(column: str) -> str:
    return f"strftime({column}, '%Y-%m')"


def rounded_quotient(numerator: str, denominator: str, half_even: bool = False) -> str:
    """Build SQL for integer division rounded to nearest; null if the denominator is <= 0."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif(greatest(({denominator})::HUGEINT, 0), 0)"
    biased = f"(2 * abs({dividend}) + {divisor})"
    tie_adjustment = (
        f" - ({biased} % (4 * {divisor}) = 2 * {divisor})::INT" if half_even else ""
    )
    return f"(sign({dividend}) * ({biased} // (2 * {divisor}){tie_adjustment}))"


def percent(
    numerator: str, denominator: str, scale: int = 1, half_even: bool = False
) -> str:
    scaled_pct = rounded_quotient(
        f"({numerator})::HUGEINT * {100 * 10**scale}", denominator, half_even
    )
    return f"({scaled_pct}::DOUBLE / {10**scale})"


def strip_whitespace(expr: str) -> str:
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x85]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def fold_to_ascii(expr: str) -> str:
    """Fold to lowercase ASCII. DuckDB lacks NFKD, so common compatibility forms are hard-coded."""
    code_ranges = (
        range(ord("A"), ord("Z") + 1),
        range(ord("a"), ord("z") + 1),
        range(48, 58),
    )
    ascii_chars = "".join(
        chr(code) for code_range in code_ranges for code in code_range
    )
    full_width = "".join(chr(ord(char) + 0xFEE0) for char in ascii_chars)
    expr = f"translate({expr}, '{full_width}ºª', '{ascii_chars}oa')"
    for char, replacement in {"ﬁ": "fi", "ﬂ": "fl", "…": "..."}.items():
        expr = f"replace({expr}, '{char}', '{replacement}')"
    expr = rf"regexp_replace(strip_accents({expr}), '\p{{Zs}}', ' ', 'g')"
    return strip_whitespace(rf"lower(regexp_replace({expr}, '[^\x00-\x7f]', '', 'g'))")


def valid_json(expr: str) -> str:
    return f"(CASE WHEN json_valid({expr}) THEN {expr} END)"


OPEN_RATE = f"{percent('opened', 'delivered')} AS open_rate"
NPS = f"{percent('promoters - detractors', 'responses')} AS nps"

STEP = f"""
    CASE WHEN json_type({valid_json('event_data')}, '$.step') NOT IN ('ARRAY', 'OBJECT', 'NULL')
         THEN json_extract_string({valid_json('event_data')}, '$.step') END"""

VISITS = f"""visits AS (
    SELECT DISTINCT usr.user_id AS user_id, ds AS visit_date, path[2:] AS target
    FROM page_tracks
    WHERE usr.user_id IS NOT NULL AND ds IS NOT NULL
      AND (path = '/costs' OR (path = '/pricing' AND {STEP} = '101'))
)"""

LISTED_EVENTS = """listed_events AS (
    SELECT * FROM message_events JOIN campaigns USING (campaign_id)
    WHERE user_id IS NOT NULL AND event_date IS NOT NULL
)"""


def answer(column_name_expr: str) -> str:
    cases = " ".join(
        f"WHEN '{column}' THEN {column}" for column in ("q1", "q2", "q2_6_text", "q3")
    )
    return f"CASE {column_name_expr} {cases} END"


STARTED_AT = r"""
    CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
         THEN TRY_CAST(start_date AS TIMESTAMP)
         WHEN regexp_full_match(start_date, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
         THEN try_strptime(start_date, '%d/%m/%Y %H:%M:%S') END"""

SECONDS = r"""
    CASE WHEN regexp_full_match(duration_seconds, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         THEN TRY_CAST(trim(duration_seconds) AS DOUBLE) END"""

IS_FINISHED = "lower(finished) IN ('verdadero', 'true', '1')"
IS_PREVIEW = "lower(status) IN ('survey preview', 'vista previa de encuesta')"

VALID_RESPONSES = f"""answered AS (
    SELECT *, {STARTED_AT} AS started_at, {SECONDS} AS any_seconds,
           {answer("coalesce(effort_column, 'q1')")} AS effort_answer,
           {answer("doubts_column")} AS doubts_answer,
           {answer("other_column")} AS other_answer,
           {answer("coalesce(awareness_column, 'q2')")} AS awareness_answer
    FROM survey_responses JOIN survey_specs USING (survey)
    WHERE sheet_tab <> '' AND {IS_FINISHED} AND NOT coalesce({IS_PREVIEW}, false)
), valid_responses AS (
    SELECT *,
           started_at BETWEEN '2026-03-01' AND '2026-03-31 23:59:59' AS in_month,
           started_at BETWEEN '2025-10-01' AND '2026-03-31 23:59:59' AS in_trend,
           CASE WHEN any_seconds BETWEEN 20 AND 3600 THEN any_seconds END AS seconds,
           CASE WHEN contains(plain, 'nem') THEN 'Neutro'
                WHEN regexp_matches(plain, 'dificil|dificl') THEN 'Dificil'
                WHEN regexp_matches(plain, 'facil|facl') THEN 'Facil'
                ELSE 'Sin clasificar' END AS effort_class
    FROM (SELECT *, {fold_to_ascii("effort_answer")} AS plain FROM answered)
    WHERE started_at IS NOT NULL
)"""

EFFORT_COUNTS = """
    count(*) FILTER (effort_class = 'Facil') AS easy,
    count(*) FILTER (effort_class = 'Neutro') AS neutral,
    count(*) FILTER (effort_class = 'Dificil') AS difficult,
    count(*) FILTER (effort_class = 'Sin clasificar') AS unclassified"""


def mentions_where(condition: str) -> str:
    """Build the CTEs that extract mentions from valid responses matching ``condition``."""
    return f"""{VALID_RESPONSES}, asked AS (
    SELECT *, coalesce(doubts_type, 'text') = 'text' AS is_text,
           string_split(doubts_answer, ',') AS parts
    FROM valid_responses WHERE {condition} AND doubts_column IN ('q1', 'q2', 'q2_6_text', 'q3')
), pieces AS (
    SELECT survey, row_seq, 'text' AS source, 1 AS place, doubts_answer AS piece
    FROM asked WHERE is_text
    UNION ALL
    SELECT survey, row_seq, 'choice', generate_subscripts(parts, 1), unnest(parts)
    FROM asked WHERE NOT is_text
    UNION ALL
    SELECT survey, row_seq, 'other', 1, other_answer FROM asked WHERE NOT is_text
), mentions AS (
    SELECT survey,
           row_number() OVER (PARTITION BY survey ORDER BY source = 'other', row_seq, place)
               AS mention_no,
           row_seq, source, mention
    FROM (SELECT *, {strip_whitespace("piece")} AS mention FROM pieces)
    WHERE length(mention) > CASE source WHEN 'choice' THEN 3 ELSE 5 END
)"""


MENTIONS = mentions_where("in_month")


def build_sessions_sql(partition_keys: str) -> str:
    """Build the CTEs that sessionize the ``views`` table by ``partition_keys``."""
    return f"""marked AS (
    SELECT *, coalesce(tracked_at > lag(tracked_at) OVER timeline + INTERVAL 30 MINUTE, true)
              AS is_first
    FROM views WINDOW timeline AS (PARTITION BY {partition_keys} ORDER BY tracked_at)
), sessions AS (
    SELECT {partition_keys}, min(tracked_at) AS session_start, max(tracked_at) AS session_end,
           count(*) AS views
    FROM (SELECT *, sum(is_first::INT) OVER (PARTITION BY {partition_keys} ORDER BY tracked_at) AS session_no
          FROM marked)
    GROUP BY {partition_keys}, session_no
)"""
