-- Action rows of January 2026 by live users and their distinct users, per action value.
SELECT a.action, count(*) AS total, count(DISTINCT a.user_id) AS unique_users
FROM user_actions a JOIN users u ON u.id = a.user_id AND u.deleted_at IS NULL
WHERE a.created_at >= TIMESTAMP '2026-01-01' AND a.created_at < TIMESTAMP '2026-02-01'
GROUP BY a.action
