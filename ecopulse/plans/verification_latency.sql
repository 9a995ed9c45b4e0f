-- Hours from signup to verification of January 2026 live signups per ecosystem name: median, p90, mean.
WITH c AS (
    SELECT id, epoch_us(verified_at - created_at) AS us FROM users
    WHERE deleted_at IS NULL AND verified_at IS NOT NULL
      AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
), j AS (
    SELECT DISTINCT e.name AS ecosystem, c.id, c.us
    FROM c JOIN users_ecosystems ue ON ue.user_id = c.id JOIN ecosystem e ON e.id = ue.ecosystem_id
), w AS (
    SELECT *, count(*) OVER (PARTITION BY ecosystem ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
              count(*) OVER (PARTITION BY ecosystem) AS n
    FROM j
)
SELECT ecosystem, count(*) AS verified_users,
       min(us) FILTER (WHERE cum * 100 >= 50 * n) / 3600000000.0 AS p50_hours,
       min(us) FILTER (WHERE cum * 100 >= 90 * n) / 3600000000.0 AS p90_hours,
       CAST(sum(us) AS DOUBLE) / count(*) / 3600000000.0 AS mean_hours
FROM w GROUP BY ecosystem
