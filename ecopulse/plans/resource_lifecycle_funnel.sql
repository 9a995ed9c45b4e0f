-- Monthly funnel of live resources created July 2025 to January 2026 per category: published (at all and within
-- 7 days) and bookmarked within 7 and 30 days of creation.
WITH r AS (
    SELECT r.*,
           EXISTS (SELECT 1 FROM bookmarks b WHERE b.entity_type IN ('resource', 'resources')
                   AND b.entity_id = r.id AND b.created_at >= r.created_at
                   AND b.created_at < r.created_at + INTERVAL 7 DAY) AS b7,
           EXISTS (SELECT 1 FROM bookmarks b WHERE b.entity_type IN ('resource', 'resources')
                   AND b.entity_id = r.id AND b.created_at >= r.created_at
                   AND b.created_at < r.created_at + INTERVAL 30 DAY) AS b30
    FROM resources r WHERE r.deleted_at IS NULL
      AND r.created_at >= TIMESTAMP '2025-07-01' AND r.created_at < TIMESTAMP '2026-02-01'
), agg AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, category_id, count(*) AS created,
           count(published_at) AS published,
           count(*) FILTER (WHERE published_at >= created_at AND published_at < created_at + INTERVAL 7 DAY)
               AS published_7d,
           count(*) FILTER (WHERE b7) AS bookmarked_7d, count(*) FILTER (WHERE b30) AS bookmarked_30d
    FROM r GROUP BY 1, 2
)
SELECT month, category_id, created, published, published_7d, bookmarked_7d, bookmarked_30d,
       CAST(((2 * 100 * published * 100 + created) // (2 * created)) AS DOUBLE) / 100 AS publish_pct,
       CAST(((2 * 100 * bookmarked_30d * 100 + created) // (2 * created)) AS DOUBLE) / 100 AS bookmarked_30d_pct
FROM agg
