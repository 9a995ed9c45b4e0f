-- Live rows created 2026-01-01 to 2026-03-09 and 2025-01-01 to 2025-03-09 per entity; NULL when none is live.
WITH rows_ AS (
    SELECT 'users' AS entity, created_at, deleted_at FROM users
    UNION ALL SELECT 'events', created_at, deleted_at FROM platform_entities WHERE entity_type = 'event'
    UNION ALL SELECT 'initiatives', created_at, deleted_at FROM platform_entities WHERE entity_type = 'initiative'
    UNION ALL SELECT 'organizations', created_at, deleted_at FROM platform_entities WHERE entity_type = 'organization'
    UNION ALL SELECT 'resources', created_at, deleted_at FROM resources
), names AS (
    SELECT * FROM (VALUES ('users'), ('events'), ('initiatives'), ('organizations'), ('resources')) v(entity)
), agg AS (
    SELECT entity,
           CAST(sum(CASE WHEN created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-03-10' THEN 1 ELSE 0 END)
                AS BIGINT) AS ytd,
           CAST(sum(CASE WHEN created_at >= TIMESTAMP '2025-01-01' AND created_at < TIMESTAMP '2025-03-10' THEN 1 ELSE 0 END)
                AS BIGINT) AS ytd_prev_year
    FROM rows_ WHERE deleted_at IS NULL GROUP BY entity
)
SELECT n.entity, a.ytd, a.ytd_prev_year FROM names n LEFT JOIN agg a USING (entity)
