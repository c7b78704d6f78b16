-- Monthly totals of the exported factor table and ledger.
SELECT 'revenue_factors' AS table_name, payment_month, count(*) AS "rows", count(DISTINCT user_id) AS users,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28, 2)) AS revenue
FROM (
{{revenue_factors}}
) GROUP BY payment_month
UNION ALL
SELECT 'revenue_ledger', payment_month, count(*), count(DISTINCT user_id),
       CAST(coalesce(sum(revenue_amount) FILTER (revenue_type = 'revenue'), 0) AS DECIMAL(28, 2))
FROM (
{{revenue_ledger}}
) GROUP BY payment_month
