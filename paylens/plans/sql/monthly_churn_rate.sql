-- New, retained, returning and churned payers per month and the churn rate.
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
act AS (SELECT DISTINCT user_id, CAST(date_trunc('month', payment_date) AS DATE) AS payment_month FROM current_payments),
firsts AS (SELECT user_id, min(payment_month) AS first_month FROM act GROUP BY 1),
spine AS (
    SELECT CAST(unnest(generate_series(CAST((SELECT min(payment_month) FROM act) AS TIMESTAMP), CAST((SELECT max(payment_month) FROM act) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS payment_month
),
per_month AS (
    SELECT s.payment_month,
           (SELECT count(*) FROM act a WHERE a.payment_month = s.payment_month) AS active_users,
           (SELECT count(*) FROM firsts f WHERE f.first_month = s.payment_month) AS new_users,
           (SELECT count(*) FROM act a JOIN act p ON p.user_id = a.user_id
                AND p.payment_month = CAST(a.payment_month - INTERVAL 1 MONTH AS DATE)
            WHERE a.payment_month = s.payment_month) AS retained_users,
           (SELECT count(*) FROM act p WHERE p.payment_month = CAST(s.payment_month - INTERVAL 1 MONTH AS DATE)) AS prev_active
    FROM spine s
)
SELECT payment_month,
       CAST(active_users AS BIGINT) AS active_users,
       CAST(new_users AS BIGINT) AS new_users,
       CAST(retained_users AS BIGINT) AS retained_users,
       CAST(active_users - new_users - retained_users AS BIGINT) AS returning_users,
       CAST(prev_active - retained_users AS BIGINT) AS churned_users,
       CASE WHEN payment_month > (SELECT min(payment_month) FROM act)
            THEN CAST(prev_active - retained_users AS DOUBLE) / prev_active END AS churn_rate
FROM per_month
