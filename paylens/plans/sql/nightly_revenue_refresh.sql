-- Row counts of the tables the nightly refresh writes.
SELECT 'ingest_payments' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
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
)
SELECT payment_id, user_id, game_name, payment_date, revenue_amount_usd, loaded_at
FROM current_payments
)
UNION ALL
SELECT 'payment_quarantine' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
WITH latest AS (
    SELECT *
    FROM game_payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1
)
SELECT payment_id, user_id, game_name, payment_date, revenue_amount_usd, loaded_at,
       CASE
           WHEN user_id IS NULL THEN 'null_user_id'
           WHEN payment_date IS NULL THEN 'null_payment_date'
           ELSE 'future_payment_date'
       END AS reason
FROM latest
WHERE user_id IS NULL
   OR payment_date IS NULL
   OR payment_date > DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER)
)
UNION ALL
SELECT 'upsert_paid_users' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
WITH winners AS (
    SELECT * FROM paid_user_updates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, deleted DESC,
        game_name ASC NULLS FIRST, language ASC NULLS FIRST,
        has_older_device_model ASC NULLS FIRST, age ASC NULLS FIRST) = 1
),
merged AS (
    SELECT u.* FROM paid_users u WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.user_id = u.user_id)
    UNION ALL
    SELECT user_id, game_name, language, has_older_device_model, age FROM winners WHERE NOT deleted
)
SELECT * FROM merged
)
UNION ALL
SELECT 'revenue_factors' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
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
monthly AS (
    SELECT user_id, CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
           CAST(coalesce(sum(revenue_amount_usd), 0) AS DECIMAL(28, 2)) AS revenue
    FROM current_payments
    GROUP BY 1, 2
),
last_paid AS (
    SELECT user_id, max(payment_month) AS last_month FROM monthly GROUP BY user_id
),
horizon AS (SELECT max(payment_month) AS h FROM monthly),
padded AS (
    SELECT user_id, payment_month, revenue FROM monthly
    UNION ALL
    SELECT user_id, CAST(last_month + INTERVAL 1 MONTH AS DATE), CAST(0 AS DECIMAL(28, 2))
    FROM last_paid, horizon
    WHERE last_month < h
),
ctx AS (
    SELECT p.user_id, p.payment_month, p.revenue,
           min(payment_month) OVER (PARTITION BY user_id) AS engagement_month,
           max(payment_month) OVER (PARTITION BY user_id) AS final_month,
           last_value(revenue) OVER (PARTITION BY user_id ORDER BY payment_month
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final_revenue,
           coalesce(lag(revenue) OVER (PARTITION BY user_id ORDER BY payment_month), revenue) AS prev,
           (SELECT h FROM horizon) AS h
    FROM padded p
),
with_churn AS (
    SELECT *, CASE WHEN final_revenue = 0 THEN final_month END AS churn_month FROM ctx
),
factors AS (
    SELECT *,
           CAST(CASE WHEN payment_month = engagement_month THEN revenue END AS DECIMAL(28, 2)) AS new_user_revenue,
           CAST(CASE WHEN revenue > prev AND coalesce(payment_month <> churn_month, true)
                     THEN revenue - prev END AS DECIMAL(28, 2)) AS expansion_revenue,
           CAST(CASE WHEN revenue < prev AND coalesce(payment_month <> churn_month, true)
                     THEN revenue - prev END AS DECIMAL(28, 2)) AS contraction_revenue,
           CAST(CASE WHEN payment_month = churn_month THEN revenue - prev END AS DECIMAL(28, 2)) AS churn_revenue,
           (year(coalesce(churn_month, CAST(h + INTERVAL 1 MONTH AS DATE))) * 12
                + month(coalesce(churn_month, CAST(h + INTERVAL 1 MONTH AS DATE))))
             - (year(engagement_month) * 12 + month(engagement_month)) AS span
    FROM with_churn
),
labelled AS (
    SELECT *,
           CAST(coalesce(new_user_revenue, 0) + coalesce(expansion_revenue, 0)
                + coalesce(contraction_revenue, 0) + coalesce(churn_revenue, 0) AS DECIMAL(28, 2)) AS revenue_changes,
           CASE WHEN new_user_revenue IS NOT NULL THEN 'new user revenue'
                WHEN expansion_revenue IS NOT NULL THEN 'expansion revenue'
                WHEN contraction_revenue IS NOT NULL THEN 'contraction revenue'
                WHEN churn_revenue IS NOT NULL THEN 'churn revenue'
                ELSE 'without changes' END AS revenue_change_factors
    FROM factors
)
SELECT f.user_id, f.payment_month, f.engagement_month, f.churn_month, f.revenue,
       f.new_user_revenue, f.expansion_revenue, f.contraction_revenue, f.churn_revenue,
       f.revenue_changes, f.revenue_change_factors,
       u.game_name, u.language, u.has_older_device_model, u.age,
       CAST(f.span % 12 AS INTEGER) AS lifetime_in_month
FROM labelled f
LEFT JOIN paid_users u ON f.user_id = u.user_id
)
UNION ALL
SELECT 'revenue_ledger' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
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
monthly AS (
    SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
           user_id,
           lower(trim(game_name)) AS game_name,
           CAST(sum(revenue_amount_usd) AS DECIMAL(28, 2)) AS total_revenue
    FROM current_payments
    GROUP BY 1, 2, 3
),
neighbours AS (
    SELECT *,
           CAST(payment_month - INTERVAL 1 MONTH AS DATE) AS previous_calendar_month,
           CAST(payment_month + INTERVAL 1 MONTH AS DATE) AS next_calendar_month,
           lag(payment_month) OVER w AS previous_paid_month,
           lag(total_revenue) OVER w AS previous_paid_revenue,
           lead(payment_month) OVER w AS next_paid_month
    FROM monthly
    WINDOW w AS (PARTITION BY user_id ORDER BY payment_month, game_name NULLS FIRST)
),
movements AS (
    SELECT payment_month, user_id, game_name, total_revenue AS revenue_amount, 'revenue' AS revenue_type
    FROM neighbours
    UNION ALL
    SELECT payment_month, user_id, game_name, total_revenue, 'new_mrr'
    FROM neighbours WHERE previous_paid_month IS NULL
    UNION ALL
    SELECT next_calendar_month, user_id, game_name, -total_revenue, 'churn'
    FROM neighbours WHERE next_paid_month IS NULL OR next_paid_month <> next_calendar_month
    UNION ALL
    SELECT payment_month, user_id, game_name, total_revenue, 'back_from_churn_revenue'
    FROM neighbours
    WHERE previous_paid_month < previous_calendar_month OR previous_paid_month = payment_month
    UNION ALL
    SELECT payment_month, user_id, game_name, -total_revenue, 'contraction_revenue'
    FROM neighbours
    WHERE previous_paid_month = previous_calendar_month AND total_revenue < previous_paid_revenue
    UNION ALL
    SELECT payment_month, user_id, game_name, total_revenue, 'expansion_revenue'
    FROM neighbours
    WHERE previous_paid_month = previous_calendar_month AND total_revenue > previous_paid_revenue
)
SELECT m.payment_month, m.user_id, m.game_name,
       CAST(m.revenue_amount AS DECIMAL(28, 2)) AS revenue_amount, m.revenue_type,
       u.language, u.has_older_device_model, u.age
FROM movements m
LEFT JOIN paid_users u ON m.user_id = u.user_id
)
UNION ALL
SELECT 'delta_ledger' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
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
monthly AS (
    SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
           user_id,
           lower(trim(game_name)) AS game_name,
           CAST(sum(revenue_amount_usd) AS DECIMAL(28, 2)) AS total_revenue
    FROM current_payments
    GROUP BY 1, 2, 3
),
neighbours AS (
    SELECT *,
           CAST(payment_month - INTERVAL 1 MONTH AS DATE) AS previous_calendar_month,
           CAST(payment_month + INTERVAL 1 MONTH AS DATE) AS next_calendar_month,
           lag(payment_month) OVER w AS previous_paid_month,
           lag(total_revenue) OVER w AS previous_paid_revenue,
           lead(payment_month) OVER w AS next_paid_month
    FROM monthly
    WINDOW w AS (PARTITION BY user_id ORDER BY payment_month, game_name NULLS FIRST)
),
movements AS (
    SELECT payment_month, user_id, game_name, total_revenue AS revenue_amount, 'revenue' AS revenue_type
    FROM neighbours
    UNION ALL
    SELECT payment_month, user_id, game_name, total_revenue, 'new_mrr'
    FROM neighbours WHERE previous_paid_month IS NULL
    UNION ALL
    SELECT next_calendar_month, user_id, game_name, -total_revenue, 'churn'
    FROM neighbours WHERE next_paid_month IS NULL OR next_paid_month <> next_calendar_month
    UNION ALL
    SELECT payment_month, user_id, game_name, total_revenue, 'back_from_churn_revenue'
    FROM neighbours
    WHERE previous_paid_month < previous_calendar_month OR previous_paid_month = payment_month
    UNION ALL
    SELECT payment_month, user_id, game_name, total_revenue - previous_paid_revenue, 'contraction_revenue'
    FROM neighbours
    WHERE previous_paid_month = previous_calendar_month AND total_revenue < previous_paid_revenue
    UNION ALL
    SELECT payment_month, user_id, game_name, total_revenue - previous_paid_revenue, 'expansion_revenue'
    FROM neighbours
    WHERE previous_paid_month = previous_calendar_month AND total_revenue > previous_paid_revenue
)
SELECT m.payment_month, m.user_id, m.game_name,
       CAST(m.revenue_amount AS DECIMAL(28, 2)) AS revenue_amount, m.revenue_type,
       u.language, u.has_older_device_model, u.age
FROM movements m
LEFT JOIN paid_users u ON m.user_id = u.user_id
)
UNION ALL
SELECT 'monthly_kpis' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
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
)
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
       CAST(coalesce(sum(revenue_amount_usd), 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(count(DISTINCT user_id) AS BIGINT) AS paid_users,
       CAST(coalesce(sum(revenue_amount_usd), 0) AS DOUBLE) / count(DISTINCT user_id) AS arpu
FROM current_payments
GROUP BY 1
)
