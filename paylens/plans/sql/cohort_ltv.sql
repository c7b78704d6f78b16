-- Cumulative revenue per cohort user by months since first payment.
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
um AS (
    SELECT user_id, CAST(date_trunc('month', payment_date) AS DATE) AS payment_month, coalesce(sum(revenue_amount_usd), 0) AS revenue
    FROM current_payments GROUP BY 1, 2
),
firsts AS (SELECT user_id, min(payment_month) AS cohort_month FROM um GROUP BY 1),
horizon AS (SELECT max(payment_month) AS h FROM um),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1),
grid AS (
    SELECT s.cohort_month, s.cohort_size, o.month_offset
    FROM sizes s, horizon,
         LATERAL (SELECT unnest(range(0, date_diff('month', s.cohort_month, horizon.h) + 1)) AS month_offset) o
),
cells AS (
    SELECT f.cohort_month, date_diff('month', f.cohort_month, u.payment_month) AS month_offset,
           count(*) AS active_users, sum(u.revenue) AS revenue
    FROM um u JOIN firsts f ON u.user_id = f.user_id
    GROUP BY 1, 2
),
cum AS (
    SELECT g.cohort_month, g.month_offset, g.cohort_size,
           CAST((SELECT coalesce(sum(c.revenue), 0) FROM cells c
                 WHERE c.cohort_month = g.cohort_month AND c.month_offset <= g.month_offset) AS DECIMAL(28, 2)) AS cumulative_revenue
    FROM grid g
)
SELECT cohort_month, CAST(month_offset AS INTEGER) AS month_offset, CAST(cohort_size AS BIGINT) AS cohort_size,
       cumulative_revenue, CAST(cumulative_revenue AS DOUBLE) / cohort_size AS ltv
FROM cum
