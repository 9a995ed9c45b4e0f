-- Earliest non-NULL action of each January 2026 signup (any date, ties by id), cut at the first comma.
WITH c AS (
    SELECT id FROM users WHERE deleted_at IS NULL
      AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
), acted AS (
    SELECT DISTINCT c.id FROM c JOIN user_actions a ON a.user_id = c.id
), ranked AS (
    SELECT a.user_id, a.action,
           row_number() OVER (PARTITION BY a.user_id ORDER BY a.created_at, a.id) AS rn
    FROM user_actions a JOIN c ON c.id = a.user_id
    WHERE a.action IS NOT NULL
), firsts AS (
    SELECT acted.id, split_part(r.action, ',', 1) AS first_action
    FROM acted LEFT JOIN ranked r ON r.user_id = acted.id AND r.rn = 1
)
SELECT first_action, count(*) AS users FROM firsts GROUP BY first_action
