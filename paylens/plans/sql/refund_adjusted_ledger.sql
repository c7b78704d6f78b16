-- MRR ledger on revenue net of refunds and corrections.
WITH current_payments AS (
{{ingest_payments}}
),
first_versions AS (
    SELECT payment_id, greatest(coalesce(revenue_amount_usd, 0), 0) AS charge
    FROM game_payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at) = 1
),
monthly AS (
    SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month, user_id, lower(trim(game_name)) AS game_name,
           sum(coalesce(revenue_amount_usd, 0)) AS net, sum(charge) AS charged
    FROM current_payments JOIN first_versions USING (payment_id)
    GROUP BY 1, 2, 3
),
paid AS (
    SELECT *, lag(payment_month) OVER w AS before, lag(net) OVER w AS net_before, lead(payment_month) OVER w AS after
    FROM monthly WHERE net > 0
    WINDOW w AS (PARTITION BY user_id ORDER BY payment_month, game_name NULLS FIRST)
),
movements AS (
    SELECT payment_month, user_id, game_name, net AS amount, 'revenue' AS kind FROM monthly
    UNION ALL
    SELECT payment_month, user_id, game_name, net - charged, 'correction' FROM monthly WHERE net <> charged
    UNION ALL
    SELECT payment_month, user_id, game_name, net, 'new_mrr' FROM paid WHERE before IS NULL
    UNION ALL
    SELECT CAST(payment_month + INTERVAL 1 MONTH AS DATE), user_id, game_name, -net, 'churn'
    FROM paid WHERE after IS NULL OR after <> payment_month + INTERVAL 1 MONTH
    UNION ALL
    SELECT payment_month, user_id, game_name, net, 'back_from_churn_revenue'
    FROM paid WHERE before < payment_month - INTERVAL 1 MONTH OR before = payment_month
    UNION ALL
    SELECT payment_month, user_id, game_name, CASE WHEN net < net_before THEN -net ELSE net END,
           CASE WHEN net < net_before THEN 'contraction_revenue' ELSE 'expansion_revenue' END
    FROM paid WHERE before = payment_month - INTERVAL 1 MONTH AND net <> net_before
)
SELECT m.payment_month, m.user_id, m.game_name, CAST(m.amount AS DECIMAL(28, 2)) AS revenue_amount, m.kind AS revenue_type,
       u.language, u.has_older_device_model, u.age
FROM movements m LEFT JOIN paid_users u ON m.user_id = u.user_id
