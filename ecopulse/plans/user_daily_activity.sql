-- Per user, ecosystem and day: distinct actions and action types, first and last action time.
SELECT user_id, ecosystem_id, CAST(created_at AS DATE) AS day, count(DISTINCT id) AS actions,
       count(DISTINCT action) AS action_types, min(created_at) AS first_at, max(created_at) AS last_at
FROM user_actions WHERE user_id IS NOT NULL GROUP BY 1, 2, 3
