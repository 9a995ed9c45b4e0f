-- Ecosystems whose January 2026 signups verify below 60% or activate within 7 days below 40%.
WITH c AS (
    SELECT id, created_at, verified_at FROM users WHERE deleted_at IS NULL
      AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
), j AS (
    SELECT e.name AS ecosystem, c.id, c.verified_at IS NOT NULL AS ver,
           EXISTS (SELECT 1 FROM user_actions a WHERE a.user_id = c.id AND a.created_at >= c.created_at
                   AND a.created_at < c.created_at + INTERVAL 7 DAY) AS act
    FROM c JOIN users_ecosystems ue ON ue.user_id = c.id JOIN ecosystem e ON e.id = ue.ecosystem_id
), agg AS (
    SELECT ecosystem, count(DISTINCT id) AS signups, count(*) FILTER (WHERE ver) AS v, count(*) FILTER (WHERE act) AS a
    FROM j GROUP BY ecosystem
), r AS (
    SELECT ecosystem, signups,
           CAST(((2 * 100 * v * 100 + signups) // (2 * signups)) AS DOUBLE) / 100 AS verification_pct,
           CAST(((2 * 100 * a * 100 + signups) // (2 * signups)) AS DOUBLE) / 100 AS activation_7d_pct
    FROM agg
)
SELECT * FROM r WHERE verification_pct < 60 OR activation_7d_pct < 40
