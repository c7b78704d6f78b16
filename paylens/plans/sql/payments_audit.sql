-- One-row audit of the exploration extract.
WITH extract AS (
SELECT p.payment_id, p.user_id, p.game_name, p.payment_date, p.revenue_amount_usd, p.loaded_at,
       u.game_name AS game_name_1, u.language, u.has_older_device_model, u.age
FROM game_payments p LEFT JOIN paid_users u ON p.user_id = u.user_id
),
g AS (SELECT user_id, count(DISTINCT game_name) AS n FROM extract WHERE user_id IS NOT NULL GROUP BY 1)
SELECT CAST(count(*) AS BIGINT) AS n_rows, 10 AS n_columns,
       CAST(coalesce(sum((payment_id IS NULL)::INT + (user_id IS NULL)::INT + (game_name IS NULL)::INT
           + (payment_date IS NULL)::INT + (revenue_amount_usd IS NULL)::INT + (loaded_at IS NULL)::INT
           + (game_name_1 IS NULL)::INT + (language IS NULL)::INT + (has_older_device_model IS NULL)::INT
           + (age IS NULL)::INT), 0) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE coalesce(game_name <> game_name_1, true)) AS BIGINT) AS game_mismatches,
       (SELECT CAST(count(*) AS BIGINT) FROM g WHERE n >= 2) AS multi_game_users,
       (SELECT avg(CAST(n AS DOUBLE)) FROM g) AS mean_games_per_user,
       min(payment_date) AS min_date, max(payment_date) AS max_date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users,
       CAST(coalesce(sum(revenue_amount_usd), 0) AS DECIMAL(28, 2)) AS total_revenue
FROM extract
