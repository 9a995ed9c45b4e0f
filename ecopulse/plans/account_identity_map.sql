WITH RECURSIVE shared AS (
    SELECT id AS user_id, lower(trim(email, ' ')) AS mark FROM users WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT DISTINCT user_id, 'visitor ' || visitor_id FROM page_views
    WHERE visitor_id IS NOT NULL AND user_id IN (SELECT id FROM users)
), firsts AS (
    SELECT user_id AS a, min(user_id) OVER (PARTITION BY mark) AS b FROM shared
), links AS (
    SELECT a, b FROM firsts UNION SELECT b, a FROM firsts
), reached AS (
    SELECT id AS user_id, id AS other FROM users
    UNION
    SELECT r.user_id, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT user_id, min(other) AS person_id, count(*) AS accounts FROM reached GROUP BY user_id
