-- Distinct actions and users of January 2026 per weekday (1 = Monday) and hour, all 168 cells.
WITH grid AS (
    SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
    FROM range(1, 8) a(w), range(0, 24) b(h)
), c AS (
    SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
           count(DISTINCT id) AS actions, count(DISTINCT user_id) AS users
    FROM user_actions
    WHERE created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
    GROUP BY 1, 2
)
SELECT g.weekday, g.hour, CAST(coalesce(c.actions, 0) AS BIGINT) AS actions, CAST(coalesce(c.users, 0) AS BIGINT) AS users
FROM grid g LEFT JOIN c ON c.weekday = g.weekday AND c.hour = g.hour
