-- Spending episodes separated by more than thirty quiet days.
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
flagged AS (
    SELECT user_id, payment_date, revenue_amount_usd,
           CASE WHEN payment_date - lag(payment_date) OVER (PARTITION BY user_id ORDER BY payment_date) <= 30
                THEN 0 ELSE 1 END AS starts
    FROM current_payments
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY payment_date, starts DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM flagged
)
SELECT user_id, min(payment_date) AS session_start, max(payment_date) AS session_end,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(coalesce(sum(revenue_amount_usd), 0) AS DECIMAL(28, 2)) AS revenue
FROM numbered
GROUP BY user_id, session
