-- Failed searches of January 2026 followed by a successful search of the same user within ten minutes.
WITH f AS (
    SELECT s.created_by, s.created_at, lower(trim(s.query, ' ')) AS q FROM track_search_results s
    WHERE s.created_at >= TIMESTAMP '2026-01-01' AND s.created_at < TIMESTAMP '2026-02-01'
      AND s.results_count = 0 AND s.created_by IS NOT NULL AND s.query IS NOT NULL AND trim(s.query, ' ') <> ''
), r AS (
    SELECT f.q, EXISTS (SELECT 1 FROM track_search_results o WHERE o.created_by = f.created_by
                        AND o.results_count > 0 AND o.created_at > f.created_at
                        AND o.created_at <= f.created_at + INTERVAL 10 MINUTE) AS rec
    FROM f
), agg AS (
    SELECT q, count(*) AS failures, count(*) FILTER (WHERE rec) AS recovered FROM r GROUP BY q
)
SELECT q AS query, failures, recovered,
       CAST(((2 * 100 * recovered * 100 + failures) // (2 * failures)) AS DOUBLE) / 100 AS recovery_pct
FROM agg
