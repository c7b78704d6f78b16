-- True monthly revenue change beside the net change of each model.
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
fmonthly AS (
    SELECT user_id, CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
           CAST(coalesce(sum(revenue_amount_usd), 0) AS DECIMAL(28, 2)) AS revenue
    FROM current_payments
    GROUP BY 1, 2
),
last_paid AS (
    SELECT user_id, max(payment_month) AS last_month FROM fmonthly GROUP BY user_id
),
horizon AS (SELECT max(payment_month) AS h FROM fmonthly),
padded AS (
    SELECT user_id, payment_month, revenue FROM fmonthly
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
),
gmonthly AS (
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
    FROM gmonthly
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
),
delta_movements AS (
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
),
kpis AS (
    SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month, CAST(coalesce(sum(revenue_amount_usd), 0) AS DECIMAL(28, 2)) AS revenue
    FROM current_payments GROUP BY 1
),
spine AS (
    SELECT CAST(unnest(generate_series(CAST((SELECT min(payment_month) FROM kpis) AS TIMESTAMP), CAST((SELECT max(payment_month) FROM kpis) + INTERVAL 1 MONTH AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS payment_month
),
nf AS (SELECT payment_month, CAST(sum(revenue_changes) AS DECIMAL(28, 2)) AS v FROM labelled GROUP BY 1),
nl AS (SELECT payment_month, CAST(sum(revenue_amount) AS DECIMAL(28, 2)) AS v FROM movements WHERE revenue_type <> 'revenue' GROUP BY 1),
nd AS (SELECT payment_month, CAST(sum(revenue_amount) AS DECIMAL(28, 2)) AS v FROM delta_movements WHERE revenue_type <> 'revenue' GROUP BY 1),
joined AS (
    SELECT s.payment_month, k.revenue,
           CAST(coalesce(k.revenue, 0) - coalesce(kp.revenue, 0) AS DECIMAL(28, 2)) AS true_change,
           nf.v AS net_factors, nl.v AS net_ledger, nd.v AS net_delta
    FROM spine s
    LEFT JOIN kpis k ON k.payment_month = s.payment_month
    LEFT JOIN kpis kp ON CAST(kp.payment_month + INTERVAL 1 MONTH AS DATE) = s.payment_month
    LEFT JOIN nf ON nf.payment_month = s.payment_month
    LEFT JOIN nl ON nl.payment_month = s.payment_month
    LEFT JOIN nd ON nd.payment_month = s.payment_month
)
SELECT *, net_delta = true_change AS delta_matches FROM joined
