-- Neighbouring calendar and paid months of each (month, user, game) group.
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
    SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
           user_id,
           lower(trim(game_name)) AS game_name,
           CAST(sum(revenue_amount_usd) AS DECIMAL(28, 2)) AS total_revenue
    FROM current_payments
    GROUP BY 1, 2, 3
),
neighbours AS (
    SELECT *,
           CAST(payment_month - INTERVAL 1 MONTH AS DATE) AS previous_calendar_month,
           CAST(payment_month + INTERVAL 1 MONTH AS DATE) AS next_calendar_month,
           lag(payment_month) OVER w AS previous_paid_month,
           lag(total_revenue) OVER w AS previous_paid_revenue,
           lead(payment_month) OVER w AS next_paid_month
    FROM monthly
    WINDOW w AS (PARTITION BY user_id ORDER BY payment_month, game_name NULLS FIRST)
)
SELECT payment_month, user_id, game_name, total_revenue, previous_calendar_month,
       next_calendar_month, previous_paid_month, previous_paid_revenue, next_paid_month
FROM neighbours
