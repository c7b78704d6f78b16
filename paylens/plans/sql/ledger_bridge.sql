-- Monthly MRR bridge of the delta ledger.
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
SELECT payment_month,
       CAST(coalesce(sum(revenue_amount) FILTER (WHERE revenue_type = 'revenue'), 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(coalesce(sum(revenue_amount) FILTER (WHERE revenue_type = 'new_mrr'), 0) AS DECIMAL(28, 2)) AS new_mrr,
       CAST(coalesce(sum(revenue_amount) FILTER (WHERE revenue_type = 'expansion_revenue'), 0) AS DECIMAL(28, 2)) AS expansion_revenue,
       CAST(coalesce(sum(revenue_amount) FILTER (WHERE revenue_type = 'contraction_revenue'), 0) AS DECIMAL(28, 2)) AS contraction_revenue,
       CAST(coalesce(sum(revenue_amount) FILTER (WHERE revenue_type = 'back_from_churn_revenue'), 0) AS DECIMAL(28, 2)) AS back_from_churn_revenue,
       CAST(coalesce(sum(revenue_amount) FILTER (WHERE revenue_type = 'churn'), 0) AS DECIMAL(28, 2)) AS churn,
       CAST(coalesce(sum(revenue_amount) FILTER (WHERE revenue_type <> 'revenue'), 0) AS DECIMAL(28, 2)) AS net_change
FROM movements
GROUP BY payment_month
