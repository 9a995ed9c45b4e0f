-- Live accounts sharing an email once outer white space and case are ignored.
WITH u AS (
    SELECT id, created_at, lower(regexp_replace(email, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS email_key
    FROM users WHERE deleted_at IS NULL
)
SELECT email_key, count(*) AS accounts, list_sort(list(id)) AS user_ids, min(created_at) AS first_created_at
FROM u GROUP BY email_key HAVING count(*) >= 2
