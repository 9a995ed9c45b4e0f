-- Signups, active live users, searches, failed searches and bookmarks per ecosystem id and day of January 2026.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-02-01', INTERVAL 1 DAY) t(d)
), g AS (
    SELECT e.id AS ecosystem_id, e.name AS ecosystem, days.day FROM ecosystem e CROSS JOIN days
), su AS (
    SELECT ue.ecosystem_id, CAST(u.created_at AS DATE) AS day, count(DISTINCT u.id) AS n
    FROM users u JOIN users_ecosystems ue ON ue.user_id = u.id WHERE u.deleted_at IS NULL GROUP BY 1, 2
), au AS (
    SELECT a.ecosystem_id, CAST(a.created_at AS DATE) AS day, count(DISTINCT a.user_id) AS n
    FROM user_actions a JOIN users u ON u.id = a.user_id AND u.deleted_at IS NULL GROUP BY 1, 2
), se AS (
    SELECT ecosystem_id, CAST(created_at AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE results_count = 0) AS z
    FROM track_search_results GROUP BY 1, 2
), bo AS (
    SELECT ecosystem_id, CAST(created_at AS DATE) AS day, count(*) AS n FROM bookmarks GROUP BY 1, 2
)
SELECT g.ecosystem_id, g.ecosystem, g.day, CAST(coalesce(su.n, 0) AS BIGINT) AS signups,
       CAST(coalesce(au.n, 0) AS BIGINT) AS active_users, CAST(coalesce(se.n, 0) AS BIGINT) AS searches,
       CAST(coalesce(se.z, 0) AS BIGINT) AS zero_result_searches, CAST(coalesce(bo.n, 0) AS BIGINT) AS bookmarks
FROM g LEFT JOIN su USING (ecosystem_id, day) LEFT JOIN au USING (ecosystem_id, day)
LEFT JOIN se USING (ecosystem_id, day) LEFT JOIN bo USING (ecosystem_id, day)
