-- January 2026 deliveries of known templates to live users, grouped by the recipient's deliveries in the 7 days
-- before (bands 0, 1-2, 3-5, 6-10, 11+), with the share followed by an action within 24 hours.
WITH d AS (
    SELECT n.* FROM notification_user n
    WHERE n.sent_at >= TIMESTAMP '2026-01-01' AND n.sent_at < TIMESTAMP '2026-02-01' AND n.template IS NOT NULL
      AND EXISTS (SELECT 1 FROM users u WHERE u.id = n.user_id AND u.deleted_at IS NULL)
), f AS (
    SELECT d.user_id,
           (SELECT count(*) FROM notification_user p WHERE p.user_id = d.user_id
             AND p.sent_at >= d.sent_at - INTERVAL 7 DAY AND p.sent_at < d.sent_at) AS load,
           EXISTS (SELECT 1 FROM user_actions a WHERE a.user_id = d.user_id
                   AND a.created_at >= d.sent_at AND a.created_at < d.sent_at + INTERVAL 24 HOUR) AS followed
    FROM d
), banded AS (
    SELECT *, CASE WHEN load >= 11 THEN 11 WHEN load >= 6 THEN 6 WHEN load >= 3 THEN 3 WHEN load >= 1 THEN 1
                   ELSE 0 END AS load_from
    FROM f
), agg AS (
    SELECT load_from, count(*) AS deliveries, count(DISTINCT user_id) AS recipients,
           count(*) FILTER (WHERE followed) AS followed
    FROM banded GROUP BY 1
)
SELECT CASE load_from WHEN 0 THEN '0' WHEN 1 THEN '1-2' WHEN 3 THEN '3-5' WHEN 6 THEN '6-10' ELSE '11+' END
           AS prior_deliveries,
       deliveries, recipients, followed,
       CAST(((2 * 100 * followed * 100 + deliveries) // (2 * deliveries)) AS DOUBLE) / 100 AS followthrough_pct
FROM agg
