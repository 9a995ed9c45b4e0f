-- Exact mean page views, visits and lifespan of anonymous and signed-in visitors of January 2026.
WITH agg AS (
    SELECT CASE WHEN user_id IS NULL THEN 'anonymous' ELSE 'signed_in' END AS visitor_type,
           sum(page_views_count) AS sp, count(page_views_count) AS np,
           sum(visits_count) AS sv, count(visits_count) AS nv,
           sum(lifespan_days) AS sl, count(lifespan_days) AS nl
    FROM track_visitors
    WHERE first_visit_on >= TIMESTAMP '2026-01-01' AND first_visit_on < TIMESTAMP '2026-02-01'
    GROUP BY 1
)
SELECT visitor_type,
       CAST(sign(sp) * ((2 * abs(sp) * 100 + nullif(np, 0)) // (2 * nullif(np, 0))) AS DOUBLE) / 100 AS avg_pageviews,
       CAST(sign(sv) * ((2 * abs(sv) * 100 + nullif(nv, 0)) // (2 * nullif(nv, 0))) AS DOUBLE) / 100 AS avg_visits,
       CAST(sign(sl) * ((2 * abs(sl) * 100 + nullif(nl, 0)) // (2 * nullif(nl, 0))) AS DOUBLE) / 100 AS avg_lifespan_days
FROM agg
