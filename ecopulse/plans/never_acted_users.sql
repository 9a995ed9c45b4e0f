-- Signups of January 2026 without any action row, each user counted once.
WITH c AS (
    SELECT id FROM users WHERE deleted_at IS NULL
      AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
), agg AS (
    SELECT count(*) AS total_signups,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM user_actions a WHERE a.user_id = c.id)) AS never_acted
    FROM c
)
SELECT total_signups, never_acted,
       CAST(sign(100 * never_acted) * ((2 * abs(100 * never_acted) * 100 + nullif(total_signups, 0))
            // (2 * nullif(total_signups, 0))) AS DOUBLE) / 100 AS inactive_pct
FROM agg
