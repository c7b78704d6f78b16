-- Revenue over the trailing three calendar months on every paid month.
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
)
SELECT a.user_id, a.payment_month, CAST(a.revenue AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(b.revenue) AS DECIMAL(28, 2)) AS revenue_3m,
       CAST(count(*) AS INTEGER) AS paid_months_3m
FROM um a
JOIN um b ON b.user_id = a.user_id
         AND b.payment_month BETWEEN CAST(a.payment_month - INTERVAL 2 MONTH AS DATE) AND a.payment_month
GROUP BY a.user_id, a.payment_month, a.revenue
