-- Signups of January 2026 per ecosystem name with verified and unverified bridge rows.
WITH cohort AS (
    SELECT id, verified_at FROM users
    WHERE deleted_at IS NULL
      AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
), joined AS (
    SELECT e.name AS ecosystem, c.id, c.verified_at
    FROM cohort c
    JOIN users_ecosystems ue ON ue.user_id = c.id
    JOIN ecosystem e ON e.id = ue.ecosystem_id
), agg AS (
    SELECT ecosystem,
           count(DISTINCT id) AS total_signups,
           CAST(sum(CASE WHEN verified_at IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS verified,
           CAST(sum(CASE WHEN verified_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unverified
    FROM joined GROUP BY ecosystem
)
SELECT ecosystem, total_signups, verified, unverified,
       CAST(sign(100 * verified) * ((2 * abs(100 * verified) * 10 + nullif(total_signups, 0))
            // (2 * nullif(total_signups, 0))) AS DOUBLE) / 10 AS verified_pct
FROM agg
ORDER BY total_signups DESC, ecosystem
