-- Latest versions that fail validation, with the first failed check.
WITH latest AS (
    SELECT *
    FROM game_payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1
)
SELECT payment_id, user_id, game_name, payment_date, revenue_amount_usd, loaded_at,
       CASE
           WHEN user_id IS NULL THEN 'null_user_id'
           WHEN payment_date IS NULL THEN 'null_payment_date'
           ELSE 'future_payment_date'
       END AS reason
FROM latest
WHERE user_id IS NULL
   OR payment_date IS NULL
   OR payment_date > DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER)
