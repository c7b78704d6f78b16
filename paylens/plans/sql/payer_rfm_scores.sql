-- Recency, frequency and monetary scores from 1 to 5 for every payer.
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
per_user AS (
    SELECT user_id,
           CAST(date_diff('month', max(CAST(date_trunc('month', payment_date) AS DATE)),
                (SELECT max(CAST(date_trunc('month', payment_date) AS DATE)) FROM current_payments)) AS INTEGER) AS recency_months,
           CAST(count(DISTINCT CAST(date_trunc('month', payment_date) AS DATE)) AS BIGINT) AS frequency,
           CAST(coalesce(sum(revenue_amount_usd), 0) AS DECIMAL(28, 2)) AS monetary
    FROM current_payments GROUP BY 1
),
n AS (SELECT count(*) AS n FROM per_user)
SELECT user_id, recency_months, frequency, monetary,
       CAST(ceil(5.0 * count(*) OVER (ORDER BY recency_months DESC) / n.n) AS INTEGER) AS r_score,
       CAST(ceil(5.0 * count(*) OVER (ORDER BY frequency) / n.n) AS INTEGER) AS f_score,
       CAST(ceil(5.0 * count(*) OVER (ORDER BY monetary) / n.n) AS INTEGER) AS m_score
FROM per_user, n
