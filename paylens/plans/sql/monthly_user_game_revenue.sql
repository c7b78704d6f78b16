-- Revenue per month, user and merged game spelling of current payments.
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
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
       user_id,
       lower(trim(game_name)) AS game_name,
       CAST(sum(revenue_amount_usd) AS DECIMAL(28, 2)) AS total_revenue
FROM current_payments
GROUP BY 1, 2, 3
