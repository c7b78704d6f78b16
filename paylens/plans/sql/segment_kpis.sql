-- Monthly KPIs by each user attribute and overall.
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
paid AS (SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month, user_id, revenue_amount_usd FROM current_payments),
segments AS (
    SELECT p.payment_month, 'game_name' AS grouping, u.game_name AS game_name, CAST(NULL AS VARCHAR) AS language, CAST(NULL AS BOOLEAN) AS has_older_device_model, CAST(NULL AS INTEGER) AS age,
           CAST(coalesce(sum(p.revenue_amount_usd), 0) AS DECIMAL(28, 2)) AS revenue,
           CAST(count(DISTINCT p.user_id) AS BIGINT) AS paid_users
    FROM paid p LEFT JOIN paid_users u ON p.user_id = u.user_id
    GROUP BY 1, u.game_name
    UNION ALL
    SELECT p.payment_month, 'language' AS grouping, CAST(NULL AS VARCHAR) AS game_name, u.language AS language, CAST(NULL AS BOOLEAN) AS has_older_device_model, CAST(NULL AS INTEGER) AS age,
           CAST(coalesce(sum(p.revenue_amount_usd), 0) AS DECIMAL(28, 2)) AS revenue,
           CAST(count(DISTINCT p.user_id) AS BIGINT) AS paid_users
    FROM paid p LEFT JOIN paid_users u ON p.user_id = u.user_id
    GROUP BY 1, u.language
    UNION ALL
    SELECT p.payment_month, 'has_older_device_model' AS grouping, CAST(NULL AS VARCHAR) AS game_name, CAST(NULL AS VARCHAR) AS language, u.has_older_device_model AS has_older_device_model, CAST(NULL AS INTEGER) AS age,
           CAST(coalesce(sum(p.revenue_amount_usd), 0) AS DECIMAL(28, 2)) AS revenue,
           CAST(count(DISTINCT p.user_id) AS BIGINT) AS paid_users
    FROM paid p LEFT JOIN paid_users u ON p.user_id = u.user_id
    GROUP BY 1, u.has_older_device_model
    UNION ALL
    SELECT p.payment_month, 'age' AS grouping, CAST(NULL AS VARCHAR) AS game_name, CAST(NULL AS VARCHAR) AS language, CAST(NULL AS BOOLEAN) AS has_older_device_model, u.age AS age,
           CAST(coalesce(sum(p.revenue_amount_usd), 0) AS DECIMAL(28, 2)) AS revenue,
           CAST(count(DISTINCT p.user_id) AS BIGINT) AS paid_users
    FROM paid p LEFT JOIN paid_users u ON p.user_id = u.user_id
    GROUP BY 1, u.age
    UNION ALL
    SELECT p.payment_month, 'all' AS grouping, CAST(NULL AS VARCHAR) AS game_name, CAST(NULL AS VARCHAR) AS language, CAST(NULL AS BOOLEAN) AS has_older_device_model, CAST(NULL AS INTEGER) AS age,
           CAST(coalesce(sum(p.revenue_amount_usd), 0) AS DECIMAL(28, 2)) AS revenue,
           CAST(count(DISTINCT p.user_id) AS BIGINT) AS paid_users
    FROM paid p LEFT JOIN paid_users u ON p.user_id = u.user_id
    GROUP BY 1
)
SELECT *, CAST(revenue AS DOUBLE) / paid_users AS arpu FROM segments
