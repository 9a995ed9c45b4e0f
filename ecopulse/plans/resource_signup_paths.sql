-- Visitors of each resource page who went on to the sign-up page, an account and an action within seven days, in this order.
WITH a AS (
    SELECT t.id AS visitor_id, u.created_at, (SELECT min(x.created_at) FROM user_actions x WHERE x.user_id = u.id AND x.created_at >= u.created_at) AS acted_at
    FROM track_visitors t JOIN users u ON u.id = t.user_id AND u.deleted_at IS NULL
), r AS (
    SELECT DISTINCT visitor_id, path, viewed_at FROM page_views WHERE visitor_id IS NOT NULL AND starts_with(path, '/resources/')
), s AS (
    SELECT DISTINCT visitor_id, viewed_at AS signup_at FROM page_views WHERE path = '/signup'
), f AS (
    SELECT r.path, r.visitor_id, s.signup_at IS NOT NULL AS saw, s.signup_at <= a.created_at AND a.created_at < r.viewed_at + INTERVAL 7 DAY AS signed,
           s.signup_at <= a.created_at AND a.acted_at < r.viewed_at + INTERVAL 7 DAY AS acted
    FROM r LEFT JOIN s ON s.visitor_id = r.visitor_id AND signup_at > viewed_at AND signup_at < viewed_at + INTERVAL 7 DAY LEFT JOIN a ON a.visitor_id = r.visitor_id
)
SELECT path, count(DISTINCT visitor_id) AS visitors, count(DISTINCT visitor_id) FILTER (saw) AS saw_signup_page,
       count(DISTINCT visitor_id) FILTER (signed) AS signed_up, count(DISTINCT visitor_id) FILTER (acted) AS acted
FROM f GROUP BY path
