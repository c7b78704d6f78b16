-- Paying users missing from the users table.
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
totals AS (
    SELECT user_id, CAST(coalesce(sum(revenue_amount_usd), 0) AS DECIMAL(28, 2)) AS revenue,
           CAST(count(*) AS BIGINT) AS payments, min(payment_date) AS first_date, max(payment_date) AS last_date
    FROM current_payments GROUP BY 1
)
SELECT t.user_id, t.payments, t.revenue, t.first_date, t.last_date
FROM totals t WHERE NOT EXISTS (SELECT 1 FROM paid_users u WHERE u.user_id = t.user_id)
