-- Day-1, day-7 and day-30 retention of January 2026 daily signup cohorts per ecosystem name.
WITH c AS (
    SELECT id, created_at FROM users WHERE deleted_at IS NULL
      AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
), f AS (
    SELECT c.id, c.created_at,
           EXISTS (SELECT 1 FROM user_actions a WHERE a.user_id = c.id
                   AND a.created_at >= c.created_at + INTERVAL 1 DAY AND a.created_at < c.created_at + INTERVAL 2 DAY) AS d1,
           EXISTS (SELECT 1 FROM user_actions a WHERE a.user_id = c.id
                   AND a.created_at >= c.created_at + INTERVAL 7 DAY AND a.created_at < c.created_at + INTERVAL 8 DAY) AS d7,
           EXISTS (SELECT 1 FROM user_actions a WHERE a.user_id = c.id
                   AND a.created_at >= c.created_at + INTERVAL 30 DAY AND a.created_at < c.created_at + INTERVAL 31 DAY) AS d30
    FROM c
), j AS (
    SELECT e.name AS ecosystem, CAST(f.created_at AS DATE) AS signup_day, f.*
    FROM f JOIN users_ecosystems ue ON ue.user_id = f.id JOIN ecosystem e ON e.id = ue.ecosystem_id
), agg AS (
    SELECT ecosystem, signup_day, count(DISTINCT id) AS signups,
           sum(CASE WHEN d1 THEN 1 ELSE 0 END) AS n1, sum(CASE WHEN d7 THEN 1 ELSE 0 END) AS n7,
           sum(CASE WHEN d30 THEN 1 ELSE 0 END) AS n30
    FROM j GROUP BY 1, 2
)
SELECT ecosystem, signup_day, signups,
       CAST(((2 * 100 * n1 * 100 + signups) // (2 * signups)) AS DOUBLE) / 100 AS d1_pct,
       CAST(((2 * 100 * n7 * 100 + signups) // (2 * signups)) AS DOUBLE) / 100 AS d7_pct,
       CAST(((2 * 100 * n30 * 100 + signups) // (2 * signups)) AS DOUBLE) / 100 AS d30_pct
FROM agg
