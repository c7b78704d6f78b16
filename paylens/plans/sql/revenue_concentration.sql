-- Revenue share of the top 1, 10 and 50 percent of payers.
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
),
ranked AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC, user_id) AS rn FROM totals),
n AS (SELECT count(*) AS n, sum(revenue) AS total FROM totals),
pct AS (SELECT unnest([1, 10, 50]) AS top_percent),
k AS (SELECT top_percent, CAST(ceil(n.n * top_percent / 100.0) AS BIGINT) AS top_users, n.total FROM pct, n)
SELECT CAST(k.top_percent AS INTEGER) AS top_percent, k.top_users,
       CAST(coalesce((SELECT sum(revenue) FROM ranked WHERE rn <= k.top_users), 0) AS DECIMAL(28, 2)) AS top_revenue,
       CASE WHEN k.total <> 0 THEN CAST(coalesce((SELECT sum(revenue) FROM ranked WHERE rn <= k.top_users), 0) AS DOUBLE)
                                   / CAST(k.total AS DOUBLE) END AS share
FROM k
