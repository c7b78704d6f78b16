-- Refund and zero-amount rates per game and month.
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
agg AS (
    SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
           lower(trim(game_name)) AS game_key,
           CAST(coalesce(sum(revenue_amount_usd) FILTER (WHERE revenue_amount_usd > 0), 0) AS DECIMAL(28, 2)) AS gross,
           CAST(-coalesce(sum(revenue_amount_usd) FILTER (WHERE revenue_amount_usd < 0), 0) AS DECIMAL(28, 2)) AS refunded,
           CAST(count(*) FILTER (WHERE revenue_amount_usd < 0) AS BIGINT) AS refund_count,
           CAST(count(*) FILTER (WHERE revenue_amount_usd = 0) AS BIGINT) AS zero_count,
           CAST(count(*) FILTER (WHERE revenue_amount_usd IS NULL) AS BIGINT) AS null_count
    FROM current_payments
    GROUP BY 1, 2
)
SELECT *, CASE WHEN gross <> 0 THEN CAST(refunded AS DOUBLE) / CAST(gross AS DOUBLE) END AS refund_ratio
FROM agg
