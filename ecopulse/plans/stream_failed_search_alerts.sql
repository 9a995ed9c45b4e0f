-- Normalised terms failing at least 20 times within one clock hour, over the whole search log.
SELECT lower(trim(query, ' ')) AS query, date_trunc('hour', created_at) AS hour_start, count(*) AS failures,
       count(DISTINCT created_by) AS searchers
FROM track_search_results WHERE results_count = 0 AND query IS NOT NULL AND trim(query, ' ') <> ''
GROUP BY 1, 2 HAVING count(*) >= 20
