-- First and latest payment month of current payments.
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
bounds AS (
    SELECT CAST(date_trunc('month', min(payment_date)) AS DATE) AS first_month,
           CAST(date_trunc('month', max(payment_date)) AS DATE) AS horizon_month
    FROM current_payments
)
SELECT first_month, horizon_month,
       CAST((year(horizon_month) * 12 + month(horizon_month))
            - (year(first_month) * 12 + month(first_month)) + 1 AS INTEGER) AS months
FROM bounds
