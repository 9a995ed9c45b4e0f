-- Live users per stakeholder label whose last login is before 2024-03-09 00:00 (two years before 2026-03-09).
SELECT g.label AS stakeholder_group, count(DISTINCT u.id) AS inactive_users
FROM users u JOIN users_stakeholder_groups_profile g ON g.user_id = u.id
WHERE u.deleted_at IS NULL AND u.last_login < TIMESTAMP '2024-03-09 00:00:00'
GROUP BY g.label
