-- Control totals, raw and current.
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
SELECT 'raw' AS scope, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT payment_id) AS BIGINT) AS distinct_payments,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users,
       CAST(coalesce(sum(revenue_amount_usd), 0) AS DECIMAL(28, 2)) AS total_revenue
FROM game_payments
UNION ALL
SELECT 'current' AS scope, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT payment_id) AS BIGINT) AS distinct_payments,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users,
       CAST(coalesce(sum(revenue_amount_usd), 0) AS DECIMAL(28, 2)) AS total_revenue
FROM current_payments
