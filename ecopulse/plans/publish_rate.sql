-- New live resources of January 2026 by live authors and their published bridge rows, per ecosystem name.
WITH r AS (
    SELECT r.id, r.published_at FROM resources r JOIN users u ON u.id = r.created_by AND u.deleted_at IS NULL
    WHERE r.deleted_at IS NULL AND r.created_at >= TIMESTAMP '2026-01-01' AND r.created_at < TIMESTAMP '2026-02-01'
), agg AS (
    SELECT e.name AS ecosystem, count(DISTINCT r.id) AS created,
           CAST(sum(CASE WHEN r.published_at IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS published
    FROM r JOIN resources_ecosystems re ON re.resource_id = r.id JOIN ecosystem e ON e.id = re.ecosystem_id
    GROUP BY 1
)
SELECT ecosystem, created, published,
       CAST(((2 * 100 * published * 10 + nullif(created, 0)) // (2 * nullif(created, 0))) AS DOUBLE) / 10
           AS publish_rate_pct
FROM agg
