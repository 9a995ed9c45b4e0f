-- Monthly live signups per ecosystem name, January 2025 to February 2026, with MoM and YoY growth.
WITH months AS (
    SELECT CAST(m AS DATE) AS month FROM range(DATE '2024-01-01', DATE '2026-03-01', INTERVAL 1 MONTH) t(m)
), names AS (
    SELECT DISTINCT name AS ecosystem FROM ecosystem
), c AS (
    SELECT e.name AS ecosystem, CAST(date_trunc('month', u.created_at) AS DATE) AS month, count(DISTINCT u.id) AS signups
    FROM users u JOIN users_ecosystems ue ON ue.user_id = u.id JOIN ecosystem e ON e.id = ue.ecosystem_id
    WHERE u.deleted_at IS NULL GROUP BY 1, 2
), d AS (
    SELECT n.ecosystem, m.month, CAST(coalesce(c.signups, 0) AS BIGINT) AS signups
    FROM names n CROSS JOIN months m LEFT JOIN c ON c.ecosystem = n.ecosystem AND c.month = m.month
), l AS (
    SELECT *, lag(signups, 1) OVER (PARTITION BY ecosystem ORDER BY month) AS prev_month,
              lag(signups, 12) OVER (PARTITION BY ecosystem ORDER BY month) AS prev_year
    FROM d
)
SELECT ecosystem, month, signups, prev_month, prev_year,
       CAST(sign(100 * (signups - prev_month)) * ((2 * abs(100 * (signups - prev_month)) * 100 + nullif(prev_month, 0))
            // (2 * nullif(prev_month, 0))) AS DOUBLE) / 100 AS mom_pct,
       CAST(sign(100 * (signups - prev_year)) * ((2 * abs(100 * (signups - prev_year)) * 100 + nullif(prev_year, 0))
            // (2 * nullif(prev_year, 0))) AS DOUBLE) / 100 AS yoy_pct
FROM l WHERE month >= DATE '2025-01-01'
