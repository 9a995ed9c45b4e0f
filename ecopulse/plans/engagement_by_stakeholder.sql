-- Live members per stakeholder label with their January 2026 actions, searches and bookmarks.
WITH m AS (
    SELECT DISTINCT g.user_id, g.label FROM users_stakeholder_groups_profile g
    JOIN users u ON u.id = g.user_id AND u.deleted_at IS NULL
), a AS (
    SELECT user_id, count(DISTINCT id) AS n FROM user_actions
    WHERE created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01' GROUP BY 1
), s AS (
    SELECT created_by AS user_id, count(*) AS n FROM track_search_results
    WHERE created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01' GROUP BY 1
), b AS (
    SELECT user_id, count(*) AS n FROM bookmarks
    WHERE created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01' GROUP BY 1
)
SELECT m.label AS stakeholder_group, count(*) AS members, count(a.n) AS active_members,
       CAST(coalesce(sum(a.n), 0) AS BIGINT) AS actions, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS searches,
       CAST(coalesce(sum(b.n), 0) AS BIGINT) AS bookmarks
FROM m LEFT JOIN a ON a.user_id = m.user_id LEFT JOIN s ON s.user_id = m.user_id LEFT JOIN b ON b.user_id = m.user_id
GROUP BY m.label
