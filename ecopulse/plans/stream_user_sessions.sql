-- Stream result: sessions of each user's distinct actions, split where the gap exceeds 30 minutes.
WITH a AS (
    SELECT DISTINCT id, user_id, ecosystem_id, created_at FROM user_actions WHERE user_id IS NOT NULL
), g AS (
    SELECT *, CASE WHEN created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at, id)
                        <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS st
    FROM a
), n AS (
    SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY created_at, id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
    FROM g
)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(DISTINCT id) AS actions,
       count(DISTINCT ecosystem_id) AS ecosystems
FROM n GROUP BY user_id, s
