-- Monthly revenue (NULL amounts as 0) plus one zero row after churned users' last month.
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
monthly AS (
    SELECT user_id, CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
           CAST(coalesce(sum(revenue_amount_usd), 0) AS DECIMAL(28, 2)) AS revenue
    FROM current_payments
    GROUP BY 1, 2
),
last_paid AS (
    SELECT user_id, max(payment_month) AS last_month FROM monthly GROUP BY user_id
),
horizon AS (SELECT max(payment_month) AS h FROM monthly)
SELECT user_id, payment_month, revenue, false AS is_padding FROM monthly
UNION ALL
SELECT user_id, CAST(last_month + INTERVAL 1 MONTH AS DATE), CAST(0 AS DECIMAL(28, 2)), true
FROM last_paid, horizon
WHERE last_month < h
