-- Distinct signups of January 2026 per stakeholder group label.
SELECT g.label AS stakeholder_group, count(DISTINCT u.id) AS users
FROM users u
JOIN users_stakeholder_groups_profile g ON g.user_id = u.id
WHERE u.deleted_at IS NULL
  AND u.created_at >= TIMESTAMP '2026-01-01' AND u.created_at < TIMESTAMP '2026-02-01'
GROUP BY g.label
ORDER BY users DESC, stakeholder_group
