-- Accounts deleted per month with verified share, ever-acted count and median lifetime in days.
WITH d AS (
    SELECT id, verified_at, CAST(date_trunc('month', deleted_at) AS DATE) AS month,
           date_sub('day', created_at, deleted_at) AS lifetime_days,
           EXISTS (SELECT 1 FROM user_actions a WHERE a.user_id = users.id) AS acted
    FROM users WHERE deleted_at IS NOT NULL
), w AS (
    SELECT *, count(*) OVER (PARTITION BY month ORDER BY lifetime_days
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
              count(*) OVER (PARTITION BY month) AS n
    FROM d
)
SELECT month, count(*) AS deleted, count(verified_at) AS verified, count(*) FILTER (WHERE acted) AS ever_acted,
       min(lifetime_days) FILTER (WHERE cum * 100 >= 50 * n) AS p50_lifetime_days
FROM w GROUP BY month
