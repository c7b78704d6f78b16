-- Dense monthly status of every payer from first payment to the horizon.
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
firsts AS (SELECT user_id, min(payment_month) AS first_month FROM um GROUP BY 1),
horizon AS (SELECT max(payment_month) AS h FROM um),
dense AS (
    SELECT f.user_id, f.first_month,
           CAST(unnest(generate_series(CAST(f.first_month AS TIMESTAMP), CAST(horizon.h AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS payment_month
    FROM firsts f, horizon
)
SELECT d.user_id, d.payment_month,
       CASE WHEN d.payment_month = d.first_month THEN 'new'
            WHEN cur.user_id IS NOT NULL AND prv.user_id IS NOT NULL THEN 'retained'
            WHEN cur.user_id IS NOT NULL THEN 'returned'
            WHEN prv.user_id IS NOT NULL THEN 'churned'
            ELSE 'dormant' END AS status,
       CAST(coalesce(cur.revenue, 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(date_diff('month', d.first_month, d.payment_month) AS INTEGER) AS months_since_first
FROM dense d
LEFT JOIN um cur ON cur.user_id = d.user_id AND cur.payment_month = d.payment_month
LEFT JOIN um prv ON prv.user_id = d.user_id AND prv.payment_month = CAST(d.payment_month - INTERVAL 1 MONTH AS DATE)
