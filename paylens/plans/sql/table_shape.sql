-- Row and column counts of the three input tables.
SELECT 'game_payments' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 6 AS n_columns FROM game_payments
UNION ALL SELECT 'paid_users', CAST(count(*) AS BIGINT), 5 FROM paid_users
UNION ALL SELECT 'paid_user_updates', CAST(count(*) AS BIGINT), 7 FROM paid_user_updates
