-- One row per distinct action id with its columns unchanged and its calendar day.
SELECT DISTINCT id, user_id, ecosystem_id, action, created_at, CAST(created_at AS DATE) AS day FROM user_actions
