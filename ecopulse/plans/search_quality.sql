-- Searches of January 2026 per ecosystem name (NULL row for NULL or unknown ids), without known deleted users.
WITH s AS (
    SELECT s.* FROM track_search_results s
    WHERE s.created_at >= TIMESTAMP '2026-01-01' AND s.created_at < TIMESTAMP '2026-02-01'
      AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = s.created_by AND u.deleted_at IS NOT NULL)
), agg AS (
    SELECT e.name AS ecosystem, count(*) AS searches, count(DISTINCT s.created_by) AS unique_searchers,
           sum(s.results_count) AS rs, count(s.results_count) AS rn,
           CAST(sum(CASE WHEN s.results_count = 0 THEN 1 WHEN s.results_count IS NULL THEN NULL ELSE 0 END) AS BIGINT)
               AS zero_results
    FROM s LEFT JOIN ecosystem e ON e.id = s.ecosystem_id
    GROUP BY 1
)
SELECT ecosystem, searches, unique_searchers,
       CAST(sign(rs) * ((2 * abs(rs) * 100 + nullif(rn, 0)) // (2 * nullif(rn, 0))) AS DOUBLE) / 100 AS avg_results,
       zero_results,
       CAST(((2 * 100 * zero_results * 100 + searches) // (2 * searches)) AS DOUBLE) / 100 AS zero_result_pct
FROM agg
