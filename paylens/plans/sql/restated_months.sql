-- Revenue of each month at its close and now, and the late payments.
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
months AS (
    SELECT DISTINCT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month
    FROM current_payments
),
closes AS (
    SELECT payment_month,
           CAST(CAST(payment_month + INTERVAL 1 MONTH + INTERVAL 5 DAY AS DATE) AS TIMESTAMP) AS close_utc
    FROM months
),
at_close AS (
    SELECT c.payment_month, g.*
    FROM closes c JOIN game_payments g ON timezone('UTC', g.loaded_at) < c.close_utc
    QUALIFY row_number() OVER (PARTITION BY c.payment_month, g.payment_id ORDER BY g.loaded_at DESC) = 1
),
at_close_sum AS (
    SELECT payment_month, sum(coalesce(revenue_amount_usd, 0)) AS v
    FROM at_close
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND payment_date <= DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER)
      AND CAST(date_trunc('month', payment_date) AS DATE) = payment_month
    GROUP BY 1
),
firsts AS (SELECT payment_id, min(loaded_at) AS first_loaded_at FROM game_payments GROUP BY 1),
now_sum AS (
    SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month, sum(coalesce(revenue_amount_usd, 0)) AS v,
           count(*) FILTER (WHERE timezone('UTC', f.first_loaded_at) >= c2.close_utc) AS late
    FROM current_payments p
    JOIN firsts f USING (payment_id)
    JOIN closes c2 ON c2.payment_month = CAST(date_trunc('month', p.payment_date) AS DATE)
    GROUP BY 1
)
SELECT n.payment_month,
       CAST(coalesce(a.v, 0) AS DECIMAL(28, 2)) AS revenue_at_close,
       CAST(n.v AS DECIMAL(28, 2)) AS revenue_now,
       CAST(n.v - coalesce(a.v, 0) AS DECIMAL(28, 2)) AS restatement,
       CAST(n.late AS BIGINT) AS late_payments
FROM now_sum n LEFT JOIN at_close_sum a ON a.payment_month = n.payment_month
