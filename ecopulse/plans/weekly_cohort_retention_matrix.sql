-- Weekly live signup cohorts (weeks from 2025-10-06 to 2026-02-23) active in each of the next 12 weeks.
WITH cw AS (
    SELECT CAST(w AS DATE) AS cohort_week FROM range(DATE '2025-10-06', DATE '2026-03-02', INTERVAL 7 DAY) t(w)
), grid AS (
    SELECT cohort_week, CAST(k AS INTEGER) AS week_offset FROM cw, range(0, 13) r(k)
    WHERE cohort_week + CAST(k * 7 AS INTEGER) <= DATE '2026-03-02'
), u AS (
    SELECT id, CAST(date_trunc('week', created_at) AS DATE) AS cohort_week FROM users WHERE deleted_at IS NULL
), aw AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', created_at) AS DATE) AS week FROM user_actions
    WHERE user_id IS NOT NULL
), sizes AS (
    SELECT cohort_week, count(*) AS cohort_size FROM u GROUP BY 1
), act AS (
    SELECT u.cohort_week, CAST((aw.week - u.cohort_week) // 7 AS INTEGER) AS week_offset, count(*) AS active_users
    FROM u JOIN aw ON aw.user_id = u.id AND aw.week >= u.cohort_week
    GROUP BY 1, 2
)
SELECT g.cohort_week, g.week_offset, CAST(coalesce(s.cohort_size, 0) AS BIGINT) AS cohort_size,
       CAST(coalesce(a.active_users, 0) AS BIGINT) AS active_users,
       CAST(((2 * 100 * coalesce(a.active_users, 0) * 100 + nullif(s.cohort_size, 0)) // (2 * nullif(s.cohort_size, 0)))
            AS DOUBLE) / 100 AS retention_pct
FROM grid g LEFT JOIN sizes s ON s.cohort_week = g.cohort_week
LEFT JOIN act a ON a.cohort_week = g.cohort_week AND a.week_offset = g.week_offset
