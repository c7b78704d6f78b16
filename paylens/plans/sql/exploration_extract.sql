-- Every delivered payment row with the user's registered attributes.
SELECT p.payment_id, p.user_id, p.game_name, p.payment_date, p.revenue_amount_usd, p.loaded_at,
       u.game_name AS game_name_1, u.language, u.has_older_device_model, u.age
FROM game_payments p LEFT JOIN paid_users u ON p.user_id = u.user_id
