-- Signups of January 2026 credited to the sites of the visits in the 30 days before, by first, last and all visits.
WITH v AS (
    SELECT DISTINCT ON (id) id, visitor_id, referrer, viewed_at FROM page_views WHERE visitor_id IS NOT NULL
), g AS (
    SELECT *, coalesce(viewed_at - lag(viewed_at) OVER w > INTERVAL 30 MINUTE, true) AS is_start FROM v WINDOW w AS (PARTITION BY visitor_id ORDER BY viewed_at, id)
), visits AS (
    SELECT visitor_id, viewed_at AS start, coalesce(nullif(lower(regexp_extract(referrer, '://([^/?#:]*)', 1)), ''), '(direct)') AS source FROM g WHERE is_start
), s AS (
    SELECT id, created_at FROM users WHERE deleted_at IS NULL AND created_at >= '2026-01-01' AND created_at < '2026-02-01'
), touches AS (
    SELECT s.id, v.visitor_id, start, source, row_number() OVER (PARTITION BY s.id ORDER BY start, v.visitor_id) AS from_first,
           row_number() OVER (PARTITION BY s.id ORDER BY start DESC, v.visitor_id) AS from_last, 1.0::DOUBLE / count(*) OVER (PARTITION BY s.id) AS part
    FROM s JOIN track_visitors t ON t.user_id = s.id JOIN visits v ON v.visitor_id = t.id AND start BETWEEN created_at - INTERVAL 30 DAY AND created_at
)
SELECT source, count(*) FILTER (from_first = 1) AS first_touch, count(*) FILTER (from_last = 1) AS last_touch, sum(part) AS shared_credit
FROM touches GROUP BY source
UNION ALL
SELECT '(none)', count(*), count(*), count(*)::DOUBLE FROM s WHERE id NOT IN (SELECT id FROM touches) HAVING count(*) > 0
