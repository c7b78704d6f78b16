-- Payments with two or more versions: first and current amounts.
WITH versions AS (
    SELECT DISTINCT payment_id, loaded_at, revenue_amount_usd, user_id FROM game_payments
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at) AS first_n,
           row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS last_n,
           count(*) OVER (PARTITION BY payment_id) AS versions
    FROM versions
)
SELECT l.payment_id, l.user_id, CAST(l.versions AS BIGINT) AS versions,
       f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at,
       f.revenue_amount_usd AS first_amount, l.revenue_amount_usd AS current_amount,
       CAST(l.revenue_amount_usd - f.revenue_amount_usd AS DECIMAL(19, 2)) AS change
FROM ordered l JOIN ordered f ON f.payment_id = l.payment_id AND f.first_n = 1
WHERE l.last_n = 1 AND l.versions >= 2
