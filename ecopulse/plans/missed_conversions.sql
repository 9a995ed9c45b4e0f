-- Anonymous visitors of January 2026 with at least 5 page views and 2 days of lifespan.
SELECT CAST(NULL AS VARCHAR) AS ecosystem, count(*) AS missed_conversions
FROM track_visitors
WHERE user_id IS NULL
  AND first_visit_on >= TIMESTAMP '2026-01-01' AND first_visit_on < TIMESTAMP '2026-02-01'
  AND page_views_count >= 5 AND lifespan_days >= 2
HAVING count(*) > 0
