-- Current payments as known at the start of 2023 (UTC).
WITH known AS (
    SELECT * FROM game_payments WHERE loaded_at <= TIMESTAMPTZ '2023-01-01 00:00:00+00'
),
latest AS (
    SELECT * FROM known
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1
)
SELECT payment_id, user_id, game_name, payment_date, revenue_amount_usd, loaded_at
FROM latest
WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND payment_date <= DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER)
