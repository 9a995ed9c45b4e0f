-- Distinct January 2026 signups by ecosystem name and stakeholder label, with subtotals and the total.
WITH c AS (
    SELECT id FROM users WHERE deleted_at IS NULL
      AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
), n AS (
    SELECT DISTINCT ue.user_id, e.name AS ecosystem FROM users_ecosystems ue JOIN ecosystem e ON e.id = ue.ecosystem_id
), g AS (
    SELECT DISTINCT user_id, label AS stakeholder_group FROM users_stakeholder_groups_profile
)
SELECT n.ecosystem, g.stakeholder_group, 0 AS ecosystem_rolled, 0 AS group_rolled, count(DISTINCT c.id) AS users
FROM c JOIN n ON n.user_id = c.id JOIN g ON g.user_id = c.id GROUP BY 1, 2
UNION ALL
SELECT n.ecosystem, NULL, 0, 1, count(DISTINCT c.id) FROM c JOIN n ON n.user_id = c.id GROUP BY 1
UNION ALL
SELECT NULL, g.stakeholder_group, 1, 0, count(DISTINCT c.id) FROM c JOIN g ON g.user_id = c.id GROUP BY 2
UNION ALL
SELECT NULL, NULL, 1, 1, count(*) FROM c
