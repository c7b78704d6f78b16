-- Users paying in two or more exact game spellings.
SELECT user_id, CAST(count(DISTINCT game_name) AS BIGINT) AS n_games,
       CAST(count(DISTINCT lower(trim(game_name))) AS BIGINT) AS n_games_normalised
FROM game_payments WHERE user_id IS NOT NULL GROUP BY user_id
HAVING count(DISTINCT game_name) >= 2
