-- Searches per Monday-to-Sunday week (2025-12-01 to the week of 2026-03-02) and ecosystem name, without known
-- deleted users, with the change of the zero-result rate from the previous calendar week.
WITH s AS (
    SELECT s.* FROM track_search_results s
    WHERE s.created_at >= TIMESTAMP '2025-12-01' AND s.created_at < TIMESTAMP '2026-03-09'
      AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = s.created_by AND u.deleted_at IS NOT NULL)
), agg AS (
    SELECT CAST(date_trunc('week', s.created_at) AS DATE) AS week, e.name AS ecosystem, count(*) AS searches,
           count(DISTINCT s.created_by) AS unique_searchers,
           sum(s.results_count) AS rs, count(s.results_count) AS rn,
           CAST(sum(CASE WHEN s.results_count = 0 THEN 1 WHEN s.results_count IS NULL THEN NULL ELSE 0 END) AS BIGINT)
               AS zero_results
    FROM s LEFT JOIN ecosystem e ON e.id = s.ecosystem_id
    GROUP BY 1, 2
), rated AS (
    SELECT week, ecosystem, searches, unique_searchers,
           CAST(sign(rs) * ((2 * abs(rs) * 100 + nullif(rn, 0)) // (2 * nullif(rn, 0))) AS DOUBLE) / 100 AS avg_results,
           zero_results,
           CAST(((2 * 100 * zero_results * 100 + searches) // (2 * searches)) AS DOUBLE) / 100 AS zero_result_pct
    FROM agg
)
SELECT a.*, round(a.zero_result_pct - b.zero_result_pct, 2) AS zero_result_pct_change
FROM rated a LEFT JOIN rated b
  ON b.ecosystem IS NOT DISTINCT FROM a.ecosystem AND b.week = a.week - INTERVAL 7 DAY
