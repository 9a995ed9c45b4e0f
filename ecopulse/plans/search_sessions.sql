-- Search bursts of January 2026 (gaps over ten minutes split them) per burst ecosystem.
WITH s AS (
    SELECT * FROM track_search_results
    WHERE created_by IS NOT NULL AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
), g AS (
    SELECT *, CASE WHEN lag(created_at) OVER (PARTITION BY created_by ORDER BY created_at) IS NULL
                     OR created_at - lag(created_at) OVER (PARTITION BY created_by ORDER BY created_at)
                        > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS st
    FROM s
), n AS (
    SELECT *, sum(st) OVER (PARTITION BY created_by ORDER BY created_at
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
    FROM g
), firsts AS (
    SELECT created_by, burst, ecosystem_id AS eco,
           row_number() OVER (PARTITION BY created_by, burst
                              ORDER BY created_at, ecosystem_id IS NULL, ecosystem_id) AS rn
    FROM n
), b AS (
    SELECT n.created_by, n.burst, count(*) AS n, max(n.created_at) AS last_at, any_value(f.eco) AS eco
    FROM n JOIN firsts f ON f.created_by = n.created_by AND f.burst = n.burst AND f.rn = 1
    GROUP BY 1, 2
), fb AS (
    SELECT b.*, NOT EXISTS (SELECT 1 FROM n WHERE n.created_by = b.created_by AND n.burst = b.burst
                            AND n.created_at = b.last_at AND (n.results_count IS NULL OR n.results_count <> 0)) AS failed
    FROM b
)
SELECT eco AS ecosystem_id, count(*) AS bursts, CAST(sum(n) AS BIGINT) AS searches,
       count(*) FILTER (WHERE failed) AS failed_bursts
FROM fb GROUP BY eco
