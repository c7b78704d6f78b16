-- Arrival delay of current payments per payment month.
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
firsts AS (SELECT payment_id, min(loaded_at) AS first_loaded_at FROM game_payments GROUP BY 1),
delays AS (
    SELECT p.*, (DATE '1970-01-01' + CAST(floor(epoch_us(f.first_loaded_at) / 86400000000) AS INTEGER)) - p.payment_date AS delay_days
    FROM current_payments p JOIN firsts f USING (payment_id)
)
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(count(*) FILTER (WHERE delay_days > 2) AS BIGINT) AS late_payments,
       CAST(count(*) FILTER (WHERE delay_days > 2) AS DOUBLE) / count(*) AS late_share,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days,
       CAST(coalesce(sum(coalesce(revenue_amount_usd, 0)) FILTER (WHERE delay_days > 2), 0) AS DECIMAL(28, 2)) AS late_revenue
FROM delays GROUP BY 1
