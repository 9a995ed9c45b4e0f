-- Per category: live resources created October 2025 to February 2026, published share and median hours to publish.
WITH r AS (
    SELECT * FROM resources WHERE deleted_at IS NULL
      AND created_at >= TIMESTAMP '2025-10-01' AND created_at < TIMESTAMP '2026-03-01'
), h AS (
    SELECT category_id, epoch_us(published_at - created_at) / 3600000000.0 AS hours FROM r WHERE published_at IS NOT NULL
), w AS (
    SELECT category_id, hours,
           count(*) OVER (PARTITION BY category_id ORDER BY hours RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           count(*) OVER (PARTITION BY category_id) AS n
    FROM h
), med AS (
    SELECT category_id, min(hours) FILTER (WHERE cum * 100 >= 50 * n) AS p50_hours FROM w GROUP BY category_id
), s AS (
    SELECT category_id, max(category_name) AS category_name, count(*) AS created, count(published_at) AS published
    FROM r GROUP BY category_id
)
SELECT s.category_id, s.category_name, s.created, s.published, CAST(m.p50_hours AS DOUBLE) AS p50_hours,
       CAST(((2 * 100 * s.published * 10 + s.created) // (2 * s.created)) AS DOUBLE) / 10 AS publish_pct
FROM s LEFT JOIN med m ON m.category_id IS NOT DISTINCT FROM s.category_id
