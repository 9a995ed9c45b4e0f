-- Every search with a non-blank query, repeats kept, with the normalised term and the calendar day.
SELECT ecosystem_id, created_by, query, results_count, created_at, lower(trim(query, ' ')) AS q,
       CAST(created_at AS DATE) AS day
FROM track_search_results WHERE query IS NOT NULL AND trim(query, ' ') <> ''
