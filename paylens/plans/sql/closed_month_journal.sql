-- Change of each payment's balance from one month's close to the next.
WITH months AS (
    SELECT CAST(unnest(generate_series(min(date_trunc('month', payment_date)),
                                       greatest(max(date_trunc('month', payment_date)) FILTER (WHERE payment_date <= loaded_at),
                                                max(date_trunc('month', loaded_at))), INTERVAL 1 MONTH)) AS DATE) AS booking_month
    FROM game_payments
),
known AS (
    SELECT m.booking_month, g.*
    FROM months m JOIN game_payments g
      ON timezone('UTC', g.loaded_at) < m.booking_month + INTERVAL 1 MONTH + INTERVAL 5 DAY
    QUALIFY row_number() OVER (PARTITION BY m.booking_month, g.payment_id ORDER BY g.loaded_at DESC) = 1
),
balances AS (
    SELECT payment_id, booking_month, CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
           coalesce(revenue_amount_usd, 0) AS balance
    FROM known
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL
      AND payment_date <= CAST(timezone('UTC', loaded_at) AS DATE)
      AND date_trunc('month', payment_date) <= booking_month
),
steps AS (
    SELECT payment_id, payment_month, booking_month, balance AS amount FROM balances
    UNION ALL
    SELECT payment_id, payment_month, CAST(booking_month + INTERVAL 1 MONTH AS DATE), -balance FROM balances
    WHERE booking_month < (SELECT max(booking_month) FROM months)
)
SELECT payment_id, payment_month, booking_month,
       CASE WHEN booking_month = payment_month THEN 'original' ELSE 'adjustment' END AS entry,
       CAST(sum(amount) AS DECIMAL(19, 2)) AS amount
FROM steps
GROUP BY 1, 2, 3
HAVING sum(amount) <> 0
