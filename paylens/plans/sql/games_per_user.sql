-- Distinct exact game spellings per user over raw rows.
SELECT user_id, CAST(count(DISTINCT game_name) AS BIGINT) AS n_games
FROM game_payments WHERE user_id IS NOT NULL GROUP BY user_id
