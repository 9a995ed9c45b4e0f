-- The 100 normalised terms of January 2026 that never returned a result (NULL counts ignored).
SELECT lower(trim(query, ' ')) AS query, count(*) AS times_searched, count(DISTINCT created_by) AS users_affected
FROM track_search_results
WHERE created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
  AND results_count IS NOT NULL AND query IS NOT NULL AND trim(query, ' ') <> ''
GROUP BY 1 HAVING max(results_count) = 0
ORDER BY times_searched DESC, query COLLATE "binary" LIMIT 100
