-- Daily, 7-day and 28-day active live users per ecosystem id for each day of January 2026.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-02-01', INTERVAL 1 DAY) t(d)
), act AS (
    SELECT DISTINCT a.ecosystem_id, a.user_id, CAST(a.created_at AS DATE) AS day
    FROM user_actions a JOIN users u ON u.id = a.user_id AND u.deleted_at IS NULL
    WHERE a.created_at >= TIMESTAMP '2025-12-05' AND a.created_at < TIMESTAMP '2026-02-01'
), grid AS (
    SELECT e.id AS ecosystem_id, days.day FROM ecosystem e, days
), agg AS (
    SELECT g.ecosystem_id, g.day,
           count(DISTINCT CASE WHEN act.day = g.day THEN act.user_id END) AS dau,
           count(DISTINCT CASE WHEN act.day > g.day - 7 THEN act.user_id END) AS wau,
           count(DISTINCT act.user_id) AS mau
    FROM grid g LEFT JOIN act ON act.ecosystem_id = g.ecosystem_id
        AND act.day <= g.day AND act.day > g.day - 28
    GROUP BY 1, 2
)
SELECT ecosystem_id, day, dau, wau, mau,
       CAST(sign(100 * dau) * ((2 * abs(100 * dau) * 100 + nullif(mau, 0)) // (2 * nullif(mau, 0))) AS DOUBLE)
           / 100 AS stickiness_pct
FROM agg
