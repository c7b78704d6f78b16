-- The users snapshot with standardised values.
SELECT user_id,
       CASE WHEN trim(game_name) <> '' THEN trim(game_name) END AS game_name,
       CASE WHEN trim(language) <> '' THEN lower(trim(language)) END AS language,
       has_older_device_model,
       CASE WHEN age BETWEEN 1 AND 119 THEN age END AS age,
       age IS NOT NULL AND NOT (age BETWEEN 1 AND 119) AS age_was_invalid
FROM paid_users
