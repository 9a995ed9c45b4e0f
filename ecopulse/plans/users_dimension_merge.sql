-- The users snapshot merged into an empty dimension: every account with its liveness flag.
SELECT id, email, created_at, verified_at, last_login, deleted_at, deleted_at IS NULL AS is_live FROM users
