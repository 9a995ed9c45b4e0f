-- Distinct users per known ecosystem id and calendar day over the whole action log.
SELECT ecosystem_id, CAST(created_at AS DATE) AS day, count(DISTINCT user_id) AS dau
FROM user_actions WHERE user_id IS NOT NULL AND ecosystem_id IN (SELECT id FROM ecosystem)
GROUP BY 1, 2
