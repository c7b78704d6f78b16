-- The users snapshot with the change feed merged in.
WITH winners AS (
    SELECT * FROM paid_user_updates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, deleted DESC,
        game_name ASC NULLS FIRST, language ASC NULLS FIRST,
        has_older_device_model ASC NULLS FIRST, age ASC NULLS FIRST) = 1
),
merged AS (
    SELECT u.* FROM paid_users u WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.user_id = u.user_id)
    UNION ALL
    SELECT user_id, game_name, language, has_older_device_model, age FROM winners WHERE NOT deleted
)
SELECT * FROM merged
