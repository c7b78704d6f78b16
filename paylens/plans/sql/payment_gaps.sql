-- Runs of unpaid months between two paid months of a user.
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
months AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', payment_date) AS DATE) AS payment_month
    FROM current_payments
),
pairs AS (
    SELECT user_id, payment_month,
           lead(payment_month) OVER (PARTITION BY user_id ORDER BY payment_month) AS next_paid
    FROM months
)
SELECT user_id,
       CAST(payment_month + INTERVAL 1 MONTH AS DATE) AS gap_start,
       CAST(next_paid - INTERVAL 1 MONTH AS DATE) AS gap_end,
       CAST(date_diff('month', payment_month, next_paid) - 1 AS INTEGER) AS gap_months,
       next_paid AS returned_month
FROM pairs
WHERE date_diff('month', payment_month, next_paid) > 1
