-- Signups of January 2026 left-joined to every action row of theirs; unmatched users never acted.
WITH c AS (
    SELECT id FROM users WHERE deleted_at IS NULL
      AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
), j AS (
    SELECT c.id, a.id AS action_id FROM c LEFT JOIN user_actions a ON a.user_id = c.id
), agg AS (
    SELECT count(*) AS total_signups,
           CAST(sum(CASE WHEN action_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS never_acted
    FROM j
)
SELECT total_signups, never_acted,
       CAST(sign(100 * never_acted) * ((2 * abs(100 * never_acted) * 100 + nullif(total_signups, 0))
            // (2 * nullif(total_signups, 0))) AS DOUBLE) / 100 AS inactive_pct
FROM agg
