-- Canonical game per spelling with usage counts.
WITH named AS (
    SELECT lower(trim(game_name)) AS game_key, game_name, user_id FROM game_payments WHERE game_name IS NOT NULL
),
spellings AS (
    SELECT game_key, game_name, count(*) AS n FROM named GROUP BY 1, 2
),
canon AS (
    SELECT game_key, game_name AS canonical_name FROM spellings
    QUALIFY row_number() OVER (PARTITION BY game_key ORDER BY n DESC, game_name) = 1
)
SELECT c.game_key, c.canonical_name,
       (SELECT CAST(count(*) AS BIGINT) FROM spellings s WHERE s.game_key = c.game_key) AS spellings,
       (SELECT CAST(count(*) AS BIGINT) FROM named n WHERE n.game_key = c.game_key) AS rows,
       (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM named n WHERE n.game_key = c.game_key) AS users
FROM canon c
