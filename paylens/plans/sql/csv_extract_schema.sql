-- Types and missing values of the exploration extract's columns, by their text.
WITH extract_rows AS (
{{extract_csv_roundtrip}}
),
texts AS (
    SELECT unnest([
        {'position': 1, 'column_name': 'payment_id', 'v': CAST(payment_id AS VARCHAR)},
        {'position': 2, 'column_name': 'user_id', 'v': user_id},
        {'position': 3, 'column_name': 'game_name', 'v': game_name},
        {'position': 4, 'column_name': 'payment_date', 'v': CAST(payment_date AS VARCHAR)},
        {'position': 5, 'column_name': 'revenue_amount_usd', 'v': CAST(revenue_amount_usd AS VARCHAR)},
        {'position': 6, 'column_name': 'loaded_at', 'v': CAST(loaded_at AS VARCHAR)},
        {'position': 7, 'column_name': 'game_name_1', 'v': game_name_1},
        {'position': 8, 'column_name': 'language', 'v': language},
        {'position': 9, 'column_name': 'has_older_device_model', 'v': CAST(has_older_device_model AS VARCHAR)},
        {'position': 10, 'column_name': 'age', 'v': CAST(age AS VARCHAR)}
    ], recursive := true)
    FROM extract_rows
)
SELECT CAST(position AS INTEGER) AS position, column_name,
       CASE WHEN bool_and(v IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(v NOT LIKE '%.%' AND try_cast(v AS INTEGER) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'int'
            WHEN bool_and(v NOT LIKE '%.%' AND try_cast(v AS BIGINT) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'bigint'
            WHEN bool_and(try_cast(v AS DOUBLE) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'double'
            WHEN bool_and(length(v) = 10 AND try_cast(v AS DATE) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'date'
            WHEN bool_and(length(v) > 10 AND try_cast(v AS TIMESTAMPTZ) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'timestamp'
            ELSE 'string' END AS data_type,
       count(v) AS non_null, count(*) - count(v) AS nulls
FROM texts GROUP BY position, column_name
