-- Live signups of January 2026 against January 2025, total and by verification.
WITH u AS (
    SELECT id, verified_at IS NOT NULL AS ver,
           created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01' AS cur,
           created_at >= TIMESTAMP '2025-01-01' AND created_at < TIMESTAMP '2025-02-01' AS prev
    FROM users WHERE deleted_at IS NULL
), seg AS (
    SELECT 'total' AS user_type, 1 AS pos,
           count(DISTINCT CASE WHEN cur THEN id END) AS c, count(DISTINCT CASE WHEN prev THEN id END) AS p FROM u
    UNION ALL
    SELECT 'validated', 2, count(DISTINCT CASE WHEN cur AND ver THEN id END),
           count(DISTINCT CASE WHEN prev AND ver THEN id END) FROM u
    UNION ALL
    SELECT 'non_validated', 3, count(DISTINCT CASE WHEN cur AND NOT ver THEN id END),
           count(DISTINCT CASE WHEN prev AND NOT ver THEN id END) FROM u
)
SELECT user_type, CAST(c AS BIGINT) AS current_period, CAST(p AS BIGINT) AS previous_period,
       CAST(sign(100 * (c - p)) * ((2 * abs(100 * (c - p)) * 100 + nullif(p, 0)) // (2 * nullif(p, 0))) AS DOUBLE)
           / 100 AS growth_pct
FROM seg
WHERE user_type = 'total' OR c + p > 0
ORDER BY pos
