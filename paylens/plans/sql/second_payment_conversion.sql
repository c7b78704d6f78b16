-- Repeat payers and days to the second payment day per cohort.
WITH latest AS (
    SELECT *
    FROM game_payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1
),
current_payments AS (
    SELECT *
    FROM latest
    WHERE user_id IS NOT NULL
      AND payment_date IS NOT NULL
      AND payment_date <= DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER)
),
firsts AS (SELECT user_id, min(payment_date) AS first_date FROM current_payments GROUP BY 1),
seconds AS (
    SELECT f.user_id, f.first_date, min(c.payment_date) FILTER (WHERE c.payment_date > f.first_date) AS second_date
    FROM firsts f JOIN current_payments c ON c.user_id = f.user_id
    GROUP BY 1, 2
)
SELECT CAST(date_trunc('month', first_date) AS DATE) AS cohort_month,
       CAST(count(*) AS BIGINT) AS users,
       CAST(count(second_date) AS BIGINT) AS repeat_users,
       CAST(count(*) FILTER (WHERE second_date - first_date <= 30) AS BIGINT) AS repeat_30d,
       avg(CAST(second_date - first_date AS DOUBLE)) AS mean_days_to_second
FROM seconds
GROUP BY 1
