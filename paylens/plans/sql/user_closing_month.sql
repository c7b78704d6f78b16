-- Last paid month per user and the month the factor model books churn in.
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
last_paid AS (
    SELECT user_id, CAST(date_trunc('month', max(payment_date)) AS DATE) AS last_paid_month
    FROM current_payments
    GROUP BY user_id
),
horizon AS (
    SELECT max(last_paid_month) AS h FROM last_paid
)
SELECT user_id, last_paid_month,
       CASE WHEN last_paid_month < h THEN CAST(last_paid_month + INTERVAL 1 MONTH AS DATE)
            ELSE last_paid_month END AS next_month,
       last_paid_month = h AS active_at_horizon
FROM last_paid, horizon
