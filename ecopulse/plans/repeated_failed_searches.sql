-- Live users repeating one failing raw query in one ecosystem during January 2026 (top 200).
SELECT e.name AS ecosystem, u.email, s.query, count(*) AS repeated_searches
FROM track_search_results s
JOIN users u ON u.id = s.created_by AND u.deleted_at IS NULL
JOIN ecosystem e ON e.id = s.ecosystem_id
WHERE s.created_at >= TIMESTAMP '2026-01-01' AND s.created_at < TIMESTAMP '2026-02-01'
  AND s.results_count = 0 AND s.query IS NOT NULL AND trim(s.query, ' ') <> ''
GROUP BY 1, 2, 3 HAVING count(*) >= 2
ORDER BY repeated_searches DESC, ecosystem COLLATE "binary", email COLLATE "binary", query COLLATE "binary"
LIMIT 200
