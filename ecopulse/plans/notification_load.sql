-- Weekly deliveries per recipient id, weeks 2025-12-01 to 2026-03-02.
WITH p AS (
    SELECT CAST(date_trunc('week', sent_at) AS DATE) AS week, user_id, count(*) AS n
    FROM notification_user
    WHERE user_id IS NOT NULL AND sent_at >= TIMESTAMP '2025-12-01' AND sent_at < TIMESTAMP '2026-03-09'
    GROUP BY 1, 2
), agg AS (
    SELECT week, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS recipients, max(n) AS max_per_recipient,
           count(*) FILTER (WHERE n >= 10) AS heavy_recipients
    FROM p GROUP BY week
)
SELECT week, deliveries, recipients, max_per_recipient, heavy_recipients,
       CAST(((2 * deliveries * 100 + recipients) // (2 * recipients)) AS DOUBLE) / 100 AS mean_per_recipient
FROM agg
