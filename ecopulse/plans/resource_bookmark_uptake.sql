-- Share of live resources created in January 2026 bookmarked within 30 days, per category.
WITH r AS (
    SELECT r.*, EXISTS (SELECT 1 FROM bookmarks b WHERE b.entity_type IN ('resource', 'resources')
                        AND b.entity_id = r.id AND b.created_at >= r.created_at
                        AND b.created_at < r.created_at + INTERVAL 30 DAY) AS taken
    FROM resources r WHERE r.deleted_at IS NULL
      AND r.created_at >= TIMESTAMP '2026-01-01' AND r.created_at < TIMESTAMP '2026-02-01'
), agg AS (
    SELECT category_id, count(*) AS created, count(published_at) AS published, count(*) FILTER (WHERE taken) AS taken_up
    FROM r GROUP BY category_id
)
SELECT category_id, created, published, taken_up,
       CAST(((2 * 100 * taken_up * 100 + created) // (2 * created)) AS DOUBLE) / 100 AS uptake_pct
FROM agg
