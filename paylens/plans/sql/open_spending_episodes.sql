-- Spending episodes under way, started and ended on each date.
WITH episodes AS (
{{payment_sessions}}
),
days AS (
    SELECT CAST(unnest(generate_series(min(session_start), max(session_end), INTERVAL 1 DAY)) AS DATE) AS active_date
    FROM episodes
)
SELECT active_date, count(*) AS open_episodes, count_if(session_start = active_date) AS started,
       count_if(session_end = active_date) AS ended
FROM days JOIN episodes ON active_date BETWEEN session_start AND session_end
GROUP BY active_date
