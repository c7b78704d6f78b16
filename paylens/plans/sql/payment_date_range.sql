-- Payment date and arrival ranges, raw and current.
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
SELECT 'raw' AS scope, min(payment_date) AS min_date, max(payment_date) AS max_date,
       min(loaded_at) AS min_loaded_at, max(loaded_at) AS max_loaded_at,
       CAST(date_diff('month', CAST(date_trunc('month', min(payment_date)) AS DATE),
                      CAST(date_trunc('month', max(payment_date)) AS DATE)) + 1 AS INTEGER) AS months
FROM game_payments
UNION ALL
SELECT 'current' AS scope, min(payment_date) AS min_date, max(payment_date) AS max_date,
       min(loaded_at) AS min_loaded_at, max(loaded_at) AS max_loaded_at,
       CAST(date_diff('month', CAST(date_trunc('month', min(payment_date)) AS DATE),
                      CAST(date_trunc('month', max(payment_date)) AS DATE)) + 1 AS INTEGER) AS months
FROM current_payments
