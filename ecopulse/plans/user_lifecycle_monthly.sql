-- New, retained, resurrected and churned active live users per month, October 2025 to February 2026.
WITH months AS (
    SELECT CAST(m AS DATE) AS month FROM range(DATE '2025-10-01', DATE '2026-03-01', INTERVAL 1 MONTH) t(m)
), act AS (
    SELECT DISTINCT a.user_id, CAST(date_trunc('month', a.created_at) AS DATE) AS month,
           CAST(date_trunc('month', u.created_at) AS DATE) AS created_month
    FROM user_actions a JOIN users u ON u.id = a.user_id AND u.deleted_at IS NULL
), m AS (
    SELECT months.month,
           (SELECT count(*) FROM act WHERE act.month = months.month) AS active,
           (SELECT count(*) FROM act WHERE act.month = months.month AND act.created_month >= months.month) AS new,
           (SELECT count(*) FROM act WHERE act.month = months.month AND act.created_month < months.month
               AND EXISTS (SELECT 1 FROM act p WHERE p.user_id = act.user_id
                           AND p.month = CAST(months.month - INTERVAL 1 MONTH AS DATE))) AS retained,
           (SELECT count(*) FROM act WHERE act.month = months.month AND act.created_month < months.month
               AND NOT EXISTS (SELECT 1 FROM act p WHERE p.user_id = act.user_id
                               AND p.month = CAST(months.month - INTERVAL 1 MONTH AS DATE))) AS resurrected,
           (SELECT count(*) FROM act p WHERE p.month = CAST(months.month - INTERVAL 1 MONTH AS DATE)
               AND NOT EXISTS (SELECT 1 FROM act c WHERE c.user_id = p.user_id AND c.month = months.month)) AS churned
    FROM months
)
SELECT month, CAST(active AS BIGINT) AS active, CAST(new AS BIGINT) AS new, CAST(retained AS BIGINT) AS retained,
       CAST(resurrected AS BIGINT) AS resurrected, CAST(churned AS BIGINT) AS churned
FROM m
