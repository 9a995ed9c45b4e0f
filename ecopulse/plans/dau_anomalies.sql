-- Days of January and February 2026 whose live active users leave the trailing 28-day mean by over 3 sd.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-12-04', DATE '2026-03-01', INTERVAL 1 DAY) t(d)
), dau AS (
    SELECT a.ecosystem_id, CAST(a.created_at AS DATE) AS day, count(DISTINCT a.user_id) AS dau
    FROM user_actions a JOIN users u ON u.id = a.user_id AND u.deleted_at IS NULL
    GROUP BY 1, 2
), daily AS (
    SELECT e.id AS ecosystem_id, days.day, CAST(coalesce(dau.dau, 0) AS BIGINT) AS dau
    FROM ecosystem e CROSS JOIN days
    LEFT JOIN dau ON dau.ecosystem_id = e.id AND dau.day = days.day
), s AS (
    SELECT *, avg(dau) OVER w AS trailing_mean, stddev_pop(dau) OVER w AS trailing_sd
    FROM daily
    WINDOW w AS (PARTITION BY ecosystem_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT ecosystem_id, day, dau, trailing_mean, trailing_sd, (dau - trailing_mean) / trailing_sd AS z
FROM s
WHERE day >= DATE '2026-01-01' AND trailing_sd > 0 AND abs(dau - trailing_mean) > 3 * trailing_sd
