-- Factor rows that differ between the feed before the latest paid month and the whole feed.
WITH after_rows AS (
SELECT * FROM (
{{revenue_factors}}
)
),
before_rows AS (
    WITH whole_feed AS (SELECT * FROM game_payments),
    start AS (SELECT CAST(date_trunc('month', max(payment_date)) AS DATE)::TIMESTAMPTZ AS at FROM (
{{ingest_payments}}
    ))
    SELECT * FROM (
        WITH game_payments AS (SELECT f.* FROM whole_feed f, start WHERE f.loaded_at::TIMESTAMPTZ < start.at)
        SELECT * FROM (
{{revenue_factors}}
        )
    )
)
SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.payment_month, b.payment_month) AS payment_month,
       CASE WHEN b.user_id IS NULL THEN 'added' WHEN a.user_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.revenue AS revenue_before, a.revenue AS revenue_after,
       b.revenue_changes AS revenue_changes_before, a.revenue_changes AS revenue_changes_after,
       b.revenue_change_factors AS factor_before, a.revenue_change_factors AS factor_after
FROM after_rows a FULL JOIN before_rows b ON a.user_id = b.user_id AND a.payment_month = b.payment_month
WHERE a.revenue IS DISTINCT FROM b.revenue OR a.revenue_changes IS DISTINCT FROM b.revenue_changes
   OR a.revenue_change_factors IS DISTINCT FROM b.revenue_change_factors
