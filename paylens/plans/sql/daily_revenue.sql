-- Revenue, payments, payers and refunds per calendar day.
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
SELECT payment_date,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(count(DISTINCT user_id) AS BIGINT) AS payers,
       CAST(coalesce(sum(revenue_amount_usd), 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(count(*) FILTER (WHERE revenue_amount_usd < 0) AS BIGINT) AS refunds
FROM current_payments
GROUP BY 1
