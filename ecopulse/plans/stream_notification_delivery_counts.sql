-- Sent deliveries and distinct recipients per template and clock hour, over the whole delivery log.
SELECT template, date_trunc('hour', sent_at) AS hour_start, count(*) AS deliveries, count(DISTINCT user_id) AS recipients
FROM notification_user WHERE sent_at IS NOT NULL GROUP BY 1, 2
