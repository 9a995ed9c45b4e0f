-- Live unpublished resources created before 2026-02-07 per ecosystem id and category.
SELECT re.ecosystem_id, r.category_id, count(DISTINCT r.id) AS drafts, min(r.created_at) AS oldest_created_at,
       count(DISTINCT r.created_by) AS authors
FROM resources r JOIN resources_ecosystems re ON re.resource_id = r.id
WHERE r.deleted_at IS NULL AND r.published_at IS NULL AND r.created_at < TIMESTAMP '2026-02-07'
GROUP BY 1, 2
