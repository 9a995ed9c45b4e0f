-- Seven-day activation of January 2026 signups per ecosystem name (bridge rows, not users, in the numerator).
WITH c AS (
    SELECT id, created_at FROM users WHERE deleted_at IS NULL
      AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
), j AS (
    SELECT e.name AS ecosystem, c.id,
           EXISTS (SELECT 1 FROM user_actions a WHERE a.user_id = c.id
                   AND a.created_at >= c.created_at AND a.created_at < c.created_at + INTERVAL 7 DAY) AS activated
    FROM c JOIN users_ecosystems ue ON ue.user_id = c.id JOIN ecosystem e ON e.id = ue.ecosystem_id
), agg AS (
    SELECT ecosystem, count(DISTINCT id) AS signups,
           CAST(sum(CASE WHEN activated THEN 1 ELSE 0 END) AS BIGINT) AS activated_within_7d
    FROM j GROUP BY ecosystem
)
SELECT ecosystem, signups, activated_within_7d,
       CAST(sign(100 * activated_within_7d) * ((2 * abs(100 * activated_within_7d) * 100 + nullif(signups, 0))
            // (2 * nullif(signups, 0))) AS DOUBLE) / 100 AS activation_7d_pct
FROM agg
