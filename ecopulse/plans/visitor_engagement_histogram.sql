-- Page-view buckets of anonymous and signed-in visitors first seen in January 2026.
WITH b AS (
    SELECT CASE WHEN user_id IS NULL THEN 'anonymous' ELSE 'signed_in' END AS visitor_type,
           CASE WHEN page_views_count IS NULL THEN 'unknown'
                WHEN page_views_count = 0 THEN '0'
                WHEN page_views_count = 1 THEN '1'
                WHEN page_views_count BETWEEN 2 AND 4 THEN '2-4'
                WHEN page_views_count BETWEEN 5 AND 9 THEN '5-9'
                WHEN page_views_count BETWEEN 10 AND 19 THEN '10-19'
                WHEN page_views_count >= 20 THEN '20+' END AS bucket
    FROM track_visitors
    WHERE first_visit_on >= TIMESTAMP '2026-01-01' AND first_visit_on < TIMESTAMP '2026-02-01'
), c AS (
    SELECT visitor_type, bucket, count(*) AS visitors FROM b GROUP BY 1, 2
), t AS (
    SELECT *, sum(visitors) OVER (PARTITION BY visitor_type) AS n FROM c
)
SELECT visitor_type, bucket, visitors,
       CAST(sign(100 * visitors) * ((2 * abs(100 * visitors) * 100 + nullif(n, 0)) // (2 * nullif(n, 0))) AS DOUBLE)
           / 100 AS share_pct
FROM t
