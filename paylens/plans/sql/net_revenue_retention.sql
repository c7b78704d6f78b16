-- Net and gross revenue retention of last month's paying users.
WITH latest AS (
    SELECT *
    FROM game_payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1
),
current_payments AS (
    SELECT *
    FROM latest
    WHERE user_id IS NOT NULL
      AND payment_date IS NOT NULL
      AND payment_date <= DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER)
),
um AS (
    SELECT user_id, CAST(date_trunc('month', payment_date) AS DATE) AS payment_month, coalesce(sum(revenue_amount_usd), 0) AS revenue
    FROM current_payments GROUP BY 1, 2
),
spine AS (
    SELECT CAST(unnest(generate_series(CAST((SELECT min(payment_month) FROM um) + INTERVAL 1 MONTH AS TIMESTAMP), CAST((SELECT max(payment_month) FROM um) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS payment_month
),
base AS (
    SELECT CAST(b.payment_month + INTERVAL 1 MONTH AS DATE) AS payment_month, b.revenue AS base,
           coalesce(n.revenue, 0) AS kept
    FROM um b
    LEFT JOIN um n ON n.user_id = b.user_id AND n.payment_month = CAST(b.payment_month + INTERVAL 1 MONTH AS DATE)
    WHERE b.revenue > 0
),
agg AS (
    SELECT payment_month, count(*) AS base_users, sum(base) AS base_revenue, sum(kept) AS retained,
           sum(least(greatest(kept, 0), base)) AS gross
    FROM base GROUP BY 1
)
SELECT s.payment_month,
       CAST(coalesce(a.base_users, 0) AS BIGINT) AS base_users,
       CAST(coalesce(a.base_revenue, 0) AS DECIMAL(28, 2)) AS base_revenue,
       CAST(coalesce(a.retained, 0) AS DECIMAL(28, 2)) AS retained_revenue,
       CAST(a.retained AS DOUBLE) / CAST(a.base_revenue AS DOUBLE) AS nrr,
       CAST(a.gross AS DOUBLE) / CAST(a.base_revenue AS DOUBLE) AS grr
FROM spine s LEFT JOIN agg a ON a.payment_month = s.payment_month
