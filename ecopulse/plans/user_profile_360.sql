-- One row per live account: memberships, groups and lifetime activity counts.
WITH u AS (
    SELECT id AS user_id, lower(regexp_replace(email, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS email_key
    FROM users WHERE deleted_at IS NULL
), e AS (
    SELECT user_id, list_sort(list(DISTINCT ecosystem_id)) AS ecosystems FROM users_ecosystems
    WHERE ecosystem_id IN (SELECT id FROM ecosystem) GROUP BY 1
), g AS (
    SELECT user_id, list_sort(list(DISTINCT label)) AS groups FROM users_stakeholder_groups_profile GROUP BY 1
), a AS (
    SELECT user_id, count(DISTINCT id) AS actions, min(created_at) AS first_action_at, max(created_at) AS last_action_at,
           count(DISTINCT CAST(created_at AS DATE)) AS active_days
    FROM user_actions GROUP BY 1
), s AS (
    SELECT created_by AS user_id, count(*) AS searches, count(*) FILTER (WHERE results_count = 0) AS zero_result_searches
    FROM track_search_results GROUP BY 1
), b AS (
    SELECT user_id, count(*) AS bookmarks FROM bookmarks GROUP BY 1
), n AS (
    SELECT user_id, count(*) AS notifications FROM notification_user WHERE sent_at IS NOT NULL GROUP BY 1
)
SELECT u.user_id, u.email_key, coalesce(e.ecosystems, CAST([] AS BIGINT[])) AS ecosystems,
       coalesce(g.groups, CAST([] AS VARCHAR[])) AS groups,
       coalesce(a.actions, 0) AS actions, a.first_action_at, a.last_action_at, coalesce(a.active_days, 0) AS active_days,
       coalesce(s.searches, 0) AS searches, coalesce(s.zero_result_searches, 0) AS zero_result_searches,
       coalesce(b.bookmarks, 0) AS bookmarks, coalesce(n.notifications, 0) AS notifications
FROM u LEFT JOIN e USING (user_id) LEFT JOIN g USING (user_id) LEFT JOIN a USING (user_id)
LEFT JOIN s USING (user_id) LEFT JOIN b USING (user_id) LEFT JOIN n USING (user_id)
