-- Days from first visit to account creation of linked visitors, per signup month November 2025 to February 2026.
WITH r AS (
    SELECT CAST(date_trunc('month', u.created_at) AS DATE) AS month, v.user_id,
           date_sub('day', v.first_visit_on, u.created_at) AS lag_days
    FROM track_visitors v JOIN users u ON u.id = v.user_id
), f AS (
    SELECT * FROM r WHERE month BETWEEN DATE '2025-11-01' AND DATE '2026-02-01'
), w AS (
    SELECT *, count(*) OVER (PARTITION BY month ORDER BY lag_days
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
              count(*) OVER (PARTITION BY month) AS n
    FROM f
)
SELECT month, count(*) AS visitors, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE lag_days >= 0) AS before_signup,
       min(lag_days) FILTER (WHERE cum * 100 >= 50 * n) AS p50_lag_days
FROM w GROUP BY month
