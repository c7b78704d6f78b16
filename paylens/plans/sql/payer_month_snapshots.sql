-- Each payer's known payments at every month's close, and their later payments.
WITH current_payments AS (
{{ingest_payments}}
),
months AS (
    SELECT DISTINCT CAST(date_trunc('month', payment_date) AS DATE) AS m FROM game_payments
    WHERE payment_date <= CAST(timezone('UTC', loaded_at) AS DATE)
),
versions AS (
    SELECT m.m, g.*
    FROM months m JOIN game_payments g ON timezone('UTC', g.loaded_at) < m.m + INTERVAL 1 MONTH + INTERVAL 5 DAY
    QUALIFY row_number() OVER (PARTITION BY m.m, g.payment_id ORDER BY g.loaded_at DESC) = 1
),
known AS (
    SELECT m, user_id, CAST(date_trunc('month', payment_date) AS DATE) AS paid, lower(trim(game_name)) AS game,
           coalesce(revenue_amount_usd, 0) AS amount
    FROM versions
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL
      AND payment_date <= CAST(timezone('UTC', loaded_at) AS DATE) AND payment_date < m + INTERVAL 1 MONTH
),
features AS (
    SELECT user_id, m, count(*) FILTER (WHERE paid = m) AS month_payments, sum(amount) FILTER (WHERE paid = m) AS month_revenue,
           count(*) AS payments, sum(amount) AS revenue, count(DISTINCT paid) AS paid_months, min(paid) AS first_month,
           count(DISTINCT game) AS games
    FROM known
    GROUP BY 1, 2
    HAVING count(*) FILTER (WHERE paid = m) > 0
),
horizon AS (SELECT date_trunc('month', max(payment_date)) AS h FROM current_payments),
outcomes AS (
    SELECT f.user_id, f.m,
           count(*) FILTER (WHERE p.payment_date < f.m + INTERVAL 4 MONTH) > 0 AS paid_next_3,
           sum(coalesce(p.revenue_amount_usd, 0)) AS revenue_next_12
    FROM features f JOIN current_payments p
      ON p.user_id = f.user_id AND p.payment_date >= f.m + INTERVAL 1 MONTH AND p.payment_date < f.m + INTERVAL 13 MONTH
    GROUP BY 1, 2
)
SELECT f.user_id, f.m AS payment_month, month_payments, CAST(month_revenue AS DECIMAL(28, 2)) AS month_revenue, payments,
       CAST(revenue AS DECIMAL(28, 2)) AS revenue, paid_months, first_month, games,
       CASE WHEN f.m + INTERVAL 3 MONTH <= h THEN coalesce(paid_next_3, false) END AS paid_next_3,
       CASE WHEN f.m + INTERVAL 12 MONTH <= h THEN CAST(coalesce(revenue_next_12, 0) AS DECIMAL(28, 2)) END AS revenue_next_12
FROM features f LEFT JOIN outcomes o ON o.user_id = f.user_id AND o.m = f.m CROSS JOIN horizon
