-- Revenue and payment count per user and month of current payments.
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
)
SELECT user_id,
       CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
       CAST(sum(revenue_amount_usd) AS DECIMAL(28, 2)) AS revenue,
       CAST(count(*) AS BIGINT) AS payments
FROM current_payments
GROUP BY 1, 2
