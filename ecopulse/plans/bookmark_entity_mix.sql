-- Bookmarks per month and kind of entity, with bookmarks of unknown entities counted apart.
WITH b AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
           CASE WHEN entity_type IN ('resource', 'resources') THEN 'resource' ELSE entity_type END AS kind,
           user_id, entity_id, entity_type
    FROM bookmarks
), f AS (
    SELECT b.*, CASE WHEN kind = 'resource' THEN NOT EXISTS (SELECT 1 FROM resources r WHERE r.id = b.entity_id)
                     ELSE NOT EXISTS (SELECT 1 FROM platform_entities p WHERE p.id = b.entity_id
                                      AND p.entity_type = b.entity_type) END AS orphan
    FROM b
)
SELECT month, kind, count(*) AS bookmarks, count(DISTINCT user_id) AS bookmarkers, count(DISTINCT entity_id) AS entities,
       count(*) FILTER (WHERE orphan) AS orphans
FROM f GROUP BY 1, 2
