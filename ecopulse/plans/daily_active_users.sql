-- Distinct live users per ecosystem name and day of January 2026, by the action's ecosystem.
SELECT e.name AS ecosystem, CAST(a.created_at AS DATE) AS day, count(DISTINCT a.user_id) AS dau
FROM user_actions a
JOIN users u ON u.id = a.user_id AND u.deleted_at IS NULL
JOIN ecosystem e ON e.id = a.ecosystem_id
WHERE a.created_at >= TIMESTAMP '2026-01-01' AND a.created_at < TIMESTAMP '2026-02-01'
GROUP BY 1, 2
