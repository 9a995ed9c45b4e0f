-- First non-NULL action at or after signup of each January 2026 signup, full text.
WITH c AS (
    SELECT id, created_at FROM users WHERE deleted_at IS NULL
      AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
), ranked AS (
    SELECT a.user_id, a.action,
           row_number() OVER (PARTITION BY a.user_id ORDER BY a.created_at, a.id) AS rn
    FROM user_actions a JOIN c ON c.id = a.user_id
    WHERE a.action IS NOT NULL AND a.created_at >= c.created_at
)
SELECT action AS first_action, count(*) AS users FROM ranked WHERE rn = 1 GROUP BY action
