-- Current payments with the user's attributes in force at the end of the payment date.
WITH current_payments AS (
{{ingest_payments}}
),
changes AS (
    SELECT user_id, updated_at AS valid_from, deleted, game_name, language, has_older_device_model, age
    FROM paid_user_updates
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at
        ORDER BY deleted DESC, game_name NULLS FIRST, language NULLS FIRST, has_older_device_model NULLS FIRST, age NULLS FIRST) = 1
),
versions AS (
    SELECT user_id, TIMESTAMPTZ '1900-01-01 00:00:00+00' AS valid_from, false AS deleted,
           game_name, language, has_older_device_model, age
    FROM paid_users
    UNION ALL
    SELECT user_id, valid_from::TIMESTAMPTZ, deleted, game_name, language, has_older_device_model, age FROM changes
)
SELECT p.payment_id, p.user_id, p.payment_date, p.revenue_amount_usd,
       CASE WHEN NOT v.deleted THEN v.game_name END AS registered_game,
       CASE WHEN NOT v.deleted THEN v.language END AS language,
       CASE WHEN NOT v.deleted THEN v.has_older_device_model END AS has_older_device_model,
       CASE WHEN NOT v.deleted THEN v.age END AS age
FROM current_payments p
LEFT JOIN versions v
  ON v.user_id = p.user_id AND v.valid_from < (p.payment_date + INTERVAL 1 DAY)::TIMESTAMPTZ
QUALIFY row_number() OVER (PARTITION BY p.payment_id ORDER BY v.valid_from DESC NULLS LAST) = 1
