-- Number of users and mean distinct games per user.
WITH g AS (SELECT user_id, count(DISTINCT game_name) AS n FROM game_payments WHERE user_id IS NOT NULL GROUP BY 1)
SELECT CAST(count(*) AS BIGINT) AS users, avg(CAST(n AS DOUBLE)) AS mean_games FROM g
