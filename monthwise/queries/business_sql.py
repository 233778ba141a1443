"""DuckDB reference SQL for the payment queries."""

from __future__ import annotations

from monthwise.queries.shared_sql import in_march, month, percent, rounded_quotient

REVENUE_MOM = """
SELECT period, start_date, end_date, count(created_at) AS transactions, sum(amount) AS revenue,
       sum(amount)::DOUBLE / count(amount) AS avg_ticket
FROM (VALUES ('Mes actual', '2026-03-01', '2026-03-31'),
             ('Mes anterior', '2026-02-01', '2026-02-28')) periods(period, start_date, end_date)
LEFT JOIN payment_transactions ON created_at::DATE BETWEEN start_date::DATE AND end_date::DATE
GROUP BY ALL
"""

TOP_CATEGORIES = f"""
WITH totals AS (
    SELECT category, count(*) AS transactions, sum(amount) AS revenue,
           sum(count(*)) OVER () AS everything
    FROM payment_transactions WHERE {in_march("created_at")} GROUP BY category
)
SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, category NULLS FIRST)::INT AS rank_no,
       category, transactions, revenue,
       {percent("transactions", "everything", 2)} AS pct_transactions
FROM totals QUALIFY rank_no <= 10
"""

DAILY_TRANSACTIONS = f"""
SELECT created_at::DATE AS day, count(*) AS transactions, sum(amount) AS amount
FROM payment_transactions WHERE {in_march("created_at")} GROUP BY 1 ORDER BY 1
"""

CATEGORY_RANK_MOVES = f"""
WITH totals AS (
    SELECT date_trunc('month', created_at) AS first_day, category, sum(amount) AS revenue
    FROM payment_transactions WHERE created_at IS NOT NULL GROUP BY ALL
), ranks AS (
    SELECT *, row_number() OVER (
        PARTITION BY first_day ORDER BY revenue DESC NULLS LAST, category NULLS FIRST
    )::INT AS rank_no
    FROM totals
)
SELECT {month("this.first_day")} AS month, this.rank_no, this.category, this.revenue,
       prev.rank_no AS prev_rank_no, prev.revenue AS prev_revenue
FROM ranks this
LEFT JOIN ranks prev ON prev.first_day = this.first_day - INTERVAL 1 MONTH
                    AND prev.category IS NOT DISTINCT FROM this.category
WHERE this.rank_no <= 10
"""

PERIOD_CALENDAR = f"""
SELECT {month("start_date")} AS report_month, start_date, last_day(start_date) AS end_date,
       (start_date - INTERVAL 1 MONTH)::DATE AS prev_start_date, start_date - 1 AS prev_end_date,
       (last_day(start_date) - INTERVAL 5 MONTH)::DATE AS campaign_trend_start,
       (start_date - INTERVAL 5 MONTH)::DATE AS effort_trend_start,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(start_date)] || ' ' || year(start_date) AS label
FROM (SELECT DISTINCT date_trunc('month', created_at)::DATE AS start_date
      FROM payment_transactions WHERE created_at IS NOT NULL)
"""


def _format_money(cents: str) -> str:
    abs_amount_sql = (
        f"format('{{:,}}.{{:02d}}', abs({cents}) // 100, abs({cents}) % 100)"
    )
    return (
        f"coalesce(CASE WHEN {cents} < 0 THEN '-' ELSE '' END || {abs_amount_sql}, '-')"
    )


FORMAT_CELLS = f"""
WITH figures AS (
    SELECT created_at::DATE AS day, category, count(*) AS transactions,
           (sum(amount) * 100)::HUGEINT AS cents,
           {rounded_quotient("sum(amount) * 100", "count(amount)", half_even=True)} AS mean_cents
    FROM payment_transactions WHERE {in_march("created_at")} GROUP BY 1, 2
)
SELECT day, category, coalesce(category, '-') AS category_text,
       transactions::VARCHAR AS transactions_text,
       {_format_money("cents")} AS revenue_text, {_format_money("mean_cents")} AS avg_ticket_text
FROM figures
"""

CATEGORY_COMPARISON = """
SELECT '2026' AS report_year, '03' AS report_month, category,
       count(*) FILTER (month(created_at) = 3) AS transactions,
       sum(amount) FILTER (month(created_at) = 3) AS revenue,
       count(*) FILTER (month(created_at) = 2) AS prev_transactions,
       sum(amount) FILTER (month(created_at) = 2) AS prev_revenue
FROM payment_transactions WHERE created_at::DATE BETWEEN '2026-02-01' AND '2026-03-31'
GROUP BY category
"""

OPEN_ITEMS = f"""
SELECT 1 AS block_no, 'refunds' AS title, category AS label, count(*) AS row_count,
       sum(amount) AS amount, NULL::DATE AS oldest_day
FROM payment_transactions WHERE {in_march("created_at")} AND amount < 0 GROUP BY category
UNION ALL
SELECT 2, 'unresolved', reason, count(*), NULL, min(created_at)::DATE
FROM support_tickets WHERE {in_march("created_at")} AND resolution_time_hours IS NULL
GROUP BY reason
"""

REVENUE_BRIDGE = f"""
WITH paid AS (
    SELECT user_id, date_trunc('month', created_at) AS first_day,
           coalesce(sum(amount), 0) AS revenue
    FROM payment_transactions WHERE created_at IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT months.first_day, user_id, min(paid.first_day) AS since,
           max(revenue) FILTER (paid.first_day = months.first_day) AS now,
           max(revenue) FILTER (paid.first_day = months.first_day - INTERVAL 1 MONTH) AS before
    FROM (SELECT DISTINCT first_day FROM paid) months, paid GROUP BY 1, 2
)
SELECT {month("first_day")} AS month,
       CASE WHEN user_id IS NULL THEN 'anonymous' WHEN now IS NULL THEN 'lost'
            WHEN since = first_day THEN 'new' WHEN before IS NULL THEN 'returned'
            WHEN now > before THEN 'grew' WHEN now < before THEN 'shrank' ELSE 'flat'
       END AS movement,
       count(user_id) AS users, sum(coalesce(now, 0)) AS revenue,
       sum(coalesce(before, 0)) AS prev_revenue, revenue - prev_revenue AS revenue_change
FROM compared WHERE coalesce(now, before) IS NOT NULL GROUP BY 1, 2
"""
