-- Deliveries of January 2026 to live users followed by an action of the recipient within 24 hours, per template.
WITH d AS (
    SELECT n.*, EXISTS (SELECT 1 FROM user_actions a WHERE a.user_id = n.user_id AND a.created_at >= n.sent_at
                        AND a.created_at < n.sent_at + INTERVAL 24 HOUR) AS followed
    FROM notification_user n JOIN users u ON u.id = n.user_id AND u.deleted_at IS NULL
    WHERE n.sent_at >= TIMESTAMP '2026-01-01' AND n.sent_at < TIMESTAMP '2026-02-01' AND n.template IS NOT NULL
), agg AS (
    SELECT template, count(*) AS deliveries, count(DISTINCT user_id) AS recipients,
           count(*) FILTER (WHERE followed) AS followed
    FROM d GROUP BY template
)
SELECT template, deliveries, recipients, followed,
       CAST(((2 * 100 * followed * 100 + deliveries) // (2 * deliveries)) AS DOUBLE) / 100 AS followthrough_pct
FROM agg
