-- Pairs of normalised terms searched by at least three users within ten minutes of each other, January 2026.
WITH s AS (
    SELECT DISTINCT created_by, lower(trim(query, ' ')) AS q, created_at FROM track_search_results
    WHERE created_by IS NOT NULL AND query IS NOT NULL AND trim(query, ' ') <> ''
      AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
), p AS (
    SELECT DISTINCT a.q AS query, b.q AS related_query, a.created_by
    FROM s a JOIN s b ON a.created_by = b.created_by AND b.created_at > a.created_at
        AND b.created_at <= a.created_at + INTERVAL 10 MINUTE AND a.q <> b.q
)
SELECT query, related_query, count(*) AS users FROM p GROUP BY 1, 2 HAVING count(*) >= 3
