-- Pairs of consecutive distinct actions of one user in January 2026 (order by time, then id).
WITH a AS (
    SELECT DISTINCT id, user_id, action, created_at FROM user_actions
    WHERE user_id IS NOT NULL AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
), p AS (
    SELECT action, lead(action) OVER w AS next_action, lead(id) OVER w AS next_id
    FROM a WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id)
)
SELECT action, next_action, count(*) AS transitions FROM p WHERE next_id IS NOT NULL GROUP BY 1, 2
