-- Deliveries not opened or clicked within a day of sending, for all whose day had passed by 2026-03-10 00:00.
SELECT id AS delivery_id, template, user_id, sent_at
FROM notification_user n
WHERE sent_at <= '2026-03-09'
  AND NOT EXISTS (SELECT 1 FROM notification_events e
                  WHERE e.delivery_id = n.id AND event_type IN ('opened', 'clicked')
                    AND occurred_at >= sent_at AND occurred_at < sent_at + INTERVAL 1 DAY)
