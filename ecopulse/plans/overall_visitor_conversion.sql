-- Share of visitors first seen in January 2026 that are linked to an account.
WITH agg AS (
    SELECT count(DISTINCT id) AS visitors, count(DISTINCT CASE WHEN user_id IS NOT NULL THEN id END) AS converted
    FROM track_visitors
    WHERE first_visit_on >= TIMESTAMP '2026-01-01' AND first_visit_on < TIMESTAMP '2026-02-01'
)
SELECT visitors, converted,
       CAST(sign(100 * converted) * ((2 * abs(100 * converted) * 100 + nullif(visitors, 0))
            // (2 * nullif(visitors, 0))) AS DOUBLE) / 100 AS conversion_pct
FROM agg
