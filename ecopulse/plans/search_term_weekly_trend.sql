-- Weekly searches per normalised term, weeks 2025-12-01 to 2026-03-02, with the change from the week before.
WITH s AS (
    SELECT lower(trim(query, ' ')) AS q, CAST(date_trunc('week', created_at) AS DATE) AS week FROM track_search_results
    WHERE query IS NOT NULL AND trim(query, ' ') <> ''
      AND created_at >= TIMESTAMP '2025-12-01' AND created_at < TIMESTAMP '2026-03-09'
), c AS (
    SELECT q, week, count(*) AS searches FROM s GROUP BY 1, 2
), f AS (
    SELECT q, min(week) AS first_week FROM c GROUP BY q
), grid AS (
    SELECT f.q, CAST(w AS DATE) AS week FROM f, range(f.first_week, DATE '2026-03-03', INTERVAL 7 DAY) r(w)
), d AS (
    SELECT g.q, g.week, CAST(coalesce(c.searches, 0) AS BIGINT) AS searches
    FROM grid g LEFT JOIN c ON c.q = g.q AND c.week = g.week
), l AS (
    SELECT *, CAST(coalesce(lag(searches) OVER (PARTITION BY q ORDER BY week), 0) AS BIGINT) AS prev_searches FROM d
)
SELECT q AS query, week, searches, prev_searches,
       CAST(sign(100 * (searches - prev_searches)) * ((2 * abs(100 * (searches - prev_searches)) * 100
            + nullif(prev_searches, 0)) // (2 * nullif(prev_searches, 0))) AS DOUBLE) / 100 AS change_pct
FROM l
