-- Days between consecutive payment days per user.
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
days AS (SELECT DISTINCT user_id, payment_date FROM current_payments),
gaps AS (
    SELECT user_id, payment_date - lag(payment_date) OVER (PARTITION BY user_id ORDER BY payment_date) AS gap
    FROM days
)
SELECT user_id, CAST(count(*) AS BIGINT) AS intervals, CAST(min(gap) AS INTEGER) AS min_days,
       CAST(max(gap) AS INTEGER) AS max_days, avg(CAST(gap AS DOUBLE)) AS mean_days
FROM gaps WHERE gap IS NOT NULL
GROUP BY user_id
