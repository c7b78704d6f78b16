-- Type, non-NULL and NULL counts of every input column.
SELECT 'game_payments' AS table_name, 'payment_id' AS column_name, 'bigint' AS data_type, CAST(count(payment_id) AS BIGINT) AS non_null, CAST(count(*) - count(payment_id) AS BIGINT) AS nulls FROM game_payments
UNION ALL
SELECT 'game_payments' AS table_name, 'user_id' AS column_name, 'string' AS data_type, CAST(count(user_id) AS BIGINT) AS non_null, CAST(count(*) - count(user_id) AS BIGINT) AS nulls FROM game_payments
UNION ALL
SELECT 'game_payments' AS table_name, 'game_name' AS column_name, 'string' AS data_type, CAST(count(game_name) AS BIGINT) AS non_null, CAST(count(*) - count(game_name) AS BIGINT) AS nulls FROM game_payments
UNION ALL
SELECT 'game_payments' AS table_name, 'payment_date' AS column_name, 'date' AS data_type, CAST(count(payment_date) AS BIGINT) AS non_null, CAST(count(*) - count(payment_date) AS BIGINT) AS nulls FROM game_payments
UNION ALL
SELECT 'game_payments' AS table_name, 'revenue_amount_usd' AS column_name, 'decimal(18,2)' AS data_type, CAST(count(revenue_amount_usd) AS BIGINT) AS non_null, CAST(count(*) - count(revenue_amount_usd) AS BIGINT) AS nulls FROM game_payments
UNION ALL
SELECT 'game_payments' AS table_name, 'loaded_at' AS column_name, 'timestamp' AS data_type, CAST(count(loaded_at) AS BIGINT) AS non_null, CAST(count(*) - count(loaded_at) AS BIGINT) AS nulls FROM game_payments
UNION ALL
SELECT 'paid_users' AS table_name, 'user_id' AS column_name, 'string' AS data_type, CAST(count(user_id) AS BIGINT) AS non_null, CAST(count(*) - count(user_id) AS BIGINT) AS nulls FROM paid_users
UNION ALL
SELECT 'paid_users' AS table_name, 'game_name' AS column_name, 'string' AS data_type, CAST(count(game_name) AS BIGINT) AS non_null, CAST(count(*) - count(game_name) AS BIGINT) AS nulls FROM paid_users
UNION ALL
SELECT 'paid_users' AS table_name, 'language' AS column_name, 'string' AS data_type, CAST(count(language) AS BIGINT) AS non_null, CAST(count(*) - count(language) AS BIGINT) AS nulls FROM paid_users
UNION ALL
SELECT 'paid_users' AS table_name, 'has_older_device_model' AS column_name, 'boolean' AS data_type, CAST(count(has_older_device_model) AS BIGINT) AS non_null, CAST(count(*) - count(has_older_device_model) AS BIGINT) AS nulls FROM paid_users
UNION ALL
SELECT 'paid_users' AS table_name, 'age' AS column_name, 'int' AS data_type, CAST(count(age) AS BIGINT) AS non_null, CAST(count(*) - count(age) AS BIGINT) AS nulls FROM paid_users
UNION ALL
SELECT 'paid_user_updates' AS table_name, 'user_id' AS column_name, 'string' AS data_type, CAST(count(user_id) AS BIGINT) AS non_null, CAST(count(*) - count(user_id) AS BIGINT) AS nulls FROM paid_user_updates
UNION ALL
SELECT 'paid_user_updates' AS table_name, 'game_name' AS column_name, 'string' AS data_type, CAST(count(game_name) AS BIGINT) AS non_null, CAST(count(*) - count(game_name) AS BIGINT) AS nulls FROM paid_user_updates
UNION ALL
SELECT 'paid_user_updates' AS table_name, 'language' AS column_name, 'string' AS data_type, CAST(count(language) AS BIGINT) AS non_null, CAST(count(*) - count(language) AS BIGINT) AS nulls FROM paid_user_updates
UNION ALL
SELECT 'paid_user_updates' AS table_name, 'has_older_device_model' AS column_name, 'boolean' AS data_type, CAST(count(has_older_device_model) AS BIGINT) AS non_null, CAST(count(*) - count(has_older_device_model) AS BIGINT) AS nulls FROM paid_user_updates
UNION ALL
SELECT 'paid_user_updates' AS table_name, 'age' AS column_name, 'int' AS data_type, CAST(count(age) AS BIGINT) AS non_null, CAST(count(*) - count(age) AS BIGINT) AS nulls FROM paid_user_updates
UNION ALL
SELECT 'paid_user_updates' AS table_name, 'updated_at' AS column_name, 'timestamp' AS data_type, CAST(count(updated_at) AS BIGINT) AS non_null, CAST(count(*) - count(updated_at) AS BIGINT) AS nulls FROM paid_user_updates
UNION ALL
SELECT 'paid_user_updates' AS table_name, 'deleted' AS column_name, 'boolean' AS data_type, CAST(count(deleted) AS BIGINT) AS non_null, CAST(count(*) - count(deleted) AS BIGINT) AS nulls FROM paid_user_updates
