-- Every version of each user's attributes with its validity interval.
WITH changes AS (
    SELECT user_id, game_name, language, has_older_device_model, age, deleted, updated_at AS valid_from
    FROM paid_user_updates
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY deleted DESC,
        game_name ASC NULLS FIRST, language ASC NULLS FIRST,
        has_older_device_model ASC NULLS FIRST, age ASC NULLS FIRST) = 1
),
versions AS (
    SELECT user_id, game_name, language, has_older_device_model, age, false AS deleted,
           CAST(NULL AS TIMESTAMPTZ) AS valid_from
    FROM paid_users
    UNION ALL
    SELECT * FROM changes
)
SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from ASC NULLS FIRST) AS valid_to,
       (lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from ASC NULLS FIRST) IS NULL) AND NOT deleted AS is_current
FROM versions
