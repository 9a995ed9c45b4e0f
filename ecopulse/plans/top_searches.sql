-- The 100 most searched normalised terms of January 2026, ties by term.
WITH s AS (
    SELECT lower(trim(query, ' ')) AS q, created_by, results_count FROM track_search_results
    WHERE created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
      AND query IS NOT NULL AND trim(query, ' ') <> ''
), agg AS (
    SELECT q, count(*) AS searches, count(DISTINCT created_by) AS unique_searchers,
           sum(CASE WHEN results_count = 0 THEN 1 WHEN results_count IS NULL THEN NULL ELSE 0 END) AS z
    FROM s GROUP BY q
)
SELECT q AS query, searches, unique_searchers,
       CAST(((2 * 100 * z * 100 + searches) // (2 * searches)) AS DOUBLE) / 100 AS zero_result_pct
FROM agg ORDER BY searches DESC, q COLLATE "binary" LIMIT 100
