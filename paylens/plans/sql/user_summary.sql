-- Lifetime payment figures and current attributes per payer.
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
winners AS (
    SELECT * FROM paid_user_updates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, deleted DESC,
        game_name ASC NULLS FIRST, language ASC NULLS FIRST,
        has_older_device_model ASC NULLS FIRST, age ASC NULLS FIRST) = 1
),
merged AS (
    SELECT u.* FROM paid_users u WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.user_id = u.user_id)
    UNION ALL
    SELECT user_id, game_name, language, has_older_device_model, age FROM winners WHERE NOT deleted
),
per_user AS (
    SELECT user_id, min(payment_date) AS first_date, max(payment_date) AS last_date,
           CAST(count(*) AS BIGINT) AS payments,
           CAST(count(DISTINCT date_trunc('month', payment_date)) AS BIGINT) AS paid_months,
           CAST(coalesce(sum(revenue_amount_usd), 0) AS DECIMAL(28, 2)) AS revenue,
           CAST(count(DISTINCT lower(trim(game_name))) AS BIGINT) AS games
    FROM current_payments GROUP BY 1
)
SELECT p.*, m.language, m.has_older_device_model, m.age
FROM per_user p LEFT JOIN merged m ON m.user_id = p.user_id
