-- Monthly live signup funnel, October 2025 to February 2026.
WITH months AS (
    SELECT CAST(m AS DATE) AS month FROM range(DATE '2025-10-01', DATE '2026-03-01', INTERVAL 1 MONTH) t(m)
), u AS (
    SELECT id, created_at, verified_at, CAST(date_trunc('month', created_at) AS DATE) AS month
    FROM users WHERE deleted_at IS NULL
), f AS (
    SELECT u.*,
           EXISTS (SELECT 1 FROM user_actions a WHERE a.user_id = u.id AND a.created_at >= u.created_at
                   AND a.created_at < u.created_at + INTERVAL 7 DAY) AS act7,
           EXISTS (SELECT 1 FROM user_actions a WHERE a.user_id = u.id AND a.created_at >= u.created_at + INTERVAL 7 DAY
                   AND a.created_at < u.created_at + INTERVAL 8 DAY) AS ret7
    FROM u WHERE month BETWEEN DATE '2025-10-01' AND DATE '2026-02-01'
), agg AS (
    SELECT month, count(*) AS signups, count(verified_at) AS verified,
           count(*) FILTER (WHERE verified_at >= created_at AND verified_at <= created_at + INTERVAL 24 HOUR) AS verified_24h,
           count(*) FILTER (WHERE act7) AS activated_7d, count(*) FILTER (WHERE ret7) AS returned_d7
    FROM f GROUP BY month
)
SELECT m.month, CAST(coalesce(signups, 0) AS BIGINT) AS signups, CAST(coalesce(verified, 0) AS BIGINT) AS verified,
       CAST(coalesce(verified_24h, 0) AS BIGINT) AS verified_24h, CAST(coalesce(activated_7d, 0) AS BIGINT) AS activated_7d,
       CAST(coalesce(returned_d7, 0) AS BIGINT) AS returned_d7
FROM months m LEFT JOIN agg USING (month)
