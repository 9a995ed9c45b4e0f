-- Kaplan-Meier share of deliveries opened within each number of hours, per template, with the log ending at 2026-03-10 00:00.
WITH d AS (
    SELECT n.id, template, sent_at, min(occurred_at) AS opened_at
    FROM notification_user n LEFT JOIN notification_events e ON e.delivery_id = n.id AND event_type IN ('opened', 'clicked')
         AND occurred_at >= sent_at AND occurred_at < '2026-03-10'
    WHERE sent_at < '2026-03-10' AND template IS NOT NULL AND NOT coalesce(user_id IN (SELECT id FROM users WHERE deleted_at IS NOT NULL), false)
    GROUP BY ALL
), h AS (
    SELECT template, opened_at, datesub('hour', sent_at, coalesce(opened_at, TIMESTAMP '2026-03-10')) AS hour FROM d
), c AS (
    SELECT template, hour, count(opened_at) AS opened FROM h GROUP BY ALL HAVING count(opened_at) > 0
), r AS (
    SELECT c.template, c.hour, count(*) AS at_risk, any_value(c.opened) AS opened FROM c JOIN h ON h.template = c.template AND h.hour >= c.hour GROUP BY ALL
)
SELECT template, hour, at_risk, opened, 1 - product(1 - opened / at_risk) OVER (PARTITION BY template ORDER BY hour) AS opened_share FROM r
