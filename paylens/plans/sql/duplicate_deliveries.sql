-- Payment versions delivered more than once.
SELECT payment_id, loaded_at, CAST(count(*) AS BIGINT) AS copies,
       any_value(payment_date) AS payment_date, any_value(revenue_amount_usd) AS revenue_amount_usd
FROM game_payments
GROUP BY payment_id, loaded_at
HAVING count(*) > 1
