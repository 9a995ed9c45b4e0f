-- Top ten live authors per ecosystem id by new live resources published in January 2026.
WITH r AS (
    SELECT r.id, r.created_by FROM resources r JOIN users u ON u.id = r.created_by AND u.deleted_at IS NULL
    WHERE r.deleted_at IS NULL AND r.published_at IS NOT NULL
      AND r.created_at >= TIMESTAMP '2026-01-01' AND r.created_at < TIMESTAMP '2026-02-01'
), pa AS (
    SELECT re.ecosystem_id, r.created_by AS author_id, count(DISTINCT r.id) AS published
    FROM r JOIN resources_ecosystems re ON re.resource_id = r.id GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY ecosystem_id ORDER BY published DESC, author_id) AS INTEGER) AS rank
    FROM pa
)
SELECT ecosystem_id, rank, author_id, published FROM ranked WHERE rank <= 10
