-- Signed-in searches of January 2026 per ecosystem name followed by a resource bookmark of the searcher within
-- 30 minutes (at or after the search).
WITH s AS (
    SELECT s.*, EXISTS (SELECT 1 FROM bookmarks b WHERE b.user_id = s.created_by
                        AND b.entity_type IN ('resource', 'resources')
                        AND b.created_at >= s.created_at AND b.created_at < s.created_at + INTERVAL 30 MINUTE) AS conv
    FROM track_search_results s
    WHERE s.created_at >= TIMESTAMP '2026-01-01' AND s.created_at < TIMESTAMP '2026-02-01'
      AND s.created_by IS NOT NULL
), agg AS (
    SELECT e.name AS ecosystem, count(*) AS searches, count(DISTINCT s.created_by) AS searchers,
           count(*) FILTER (WHERE conv) AS converted,
           count(*) FILTER (WHERE conv AND s.results_count = 0) AS converted_after_zero_results
    FROM s LEFT JOIN ecosystem e ON e.id = s.ecosystem_id
    GROUP BY 1
)
SELECT ecosystem, searches, searchers, converted, converted_after_zero_results,
       CAST(((2 * 100 * converted * 100 + searches) // (2 * searches)) AS DOUBLE) / 100 AS conversion_pct
FROM agg
