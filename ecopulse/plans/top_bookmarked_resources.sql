-- Ten most bookmarked resources of January 2026 per ecosystem id.
WITH c AS (
    SELECT b.ecosystem_id, b.entity_id AS resource_id, count(*) AS bookmarks, count(DISTINCT b.user_id) AS bookmarkers
    FROM bookmarks b
    WHERE b.entity_type IN ('resource', 'resources')
      AND b.created_at >= TIMESTAMP '2026-01-01' AND b.created_at < TIMESTAMP '2026-02-01'
      AND b.ecosystem_id IN (SELECT id FROM ecosystem)
      AND b.entity_id IN (SELECT id FROM resources)
    GROUP BY 1, 2
), ranked AS (
    SELECT c.*, r.category_name,
           CAST(row_number() OVER (PARTITION BY c.ecosystem_id ORDER BY c.bookmarks DESC, c.resource_id) AS INTEGER) AS rank
    FROM c JOIN resources r ON r.id = c.resource_id
)
SELECT ecosystem_id, rank, resource_id, category_name, bookmarks, bookmarkers FROM ranked WHERE rank <= 10
