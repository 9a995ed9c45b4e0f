-- Mean whole minutes from signup to the earliest action of any date, January 2026 signups.
WITH c AS (
    SELECT id, created_at FROM users WHERE deleted_at IS NULL
      AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
), m AS (
    SELECT c.id, date_sub('minute', c.created_at, min(a.created_at)) AS minutes
    FROM c JOIN user_actions a ON a.user_id = c.id GROUP BY c.id, c.created_at
), agg AS (
    SELECT sum(minutes) AS s, count(minutes) AS n FROM m
)
SELECT CAST(sign(s) * ((2 * abs(s) * 10 + nullif(n, 0)) // (2 * nullif(n, 0))) AS DOUBLE) / 10
           AS avg_minutes_to_first_action
FROM agg
