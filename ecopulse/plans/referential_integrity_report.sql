-- Rows, NULL keys, orphan rows and orphan keys of every link between the platform tables.
WITH l AS (
    SELECT 'users_ecosystems.user_id' AS link, user_id AS k, user_id IN (SELECT id FROM users) AS found FROM users_ecosystems
    UNION ALL SELECT 'users_stakeholder_groups_profile.user_id', user_id, user_id IN (SELECT id FROM users)
        FROM users_stakeholder_groups_profile
    UNION ALL SELECT 'track_visitors.user_id', user_id, user_id IN (SELECT id FROM users) FROM track_visitors
    UNION ALL SELECT 'user_actions.user_id', user_id, user_id IN (SELECT id FROM users) FROM user_actions
    UNION ALL SELECT 'resources.created_by', created_by, created_by IN (SELECT id FROM users) FROM resources
    UNION ALL SELECT 'bookmarks.user_id', user_id, user_id IN (SELECT id FROM users) FROM bookmarks
    UNION ALL SELECT 'track_search_results.created_by', created_by, created_by IN (SELECT id FROM users)
        FROM track_search_results
    UNION ALL SELECT 'notification_user.user_id', user_id, user_id IN (SELECT id FROM users) FROM notification_user
    UNION ALL SELECT 'users_ecosystems.ecosystem_id', ecosystem_id, ecosystem_id IN (SELECT id FROM ecosystem)
        FROM users_ecosystems
    UNION ALL SELECT 'user_actions.ecosystem_id', ecosystem_id, ecosystem_id IN (SELECT id FROM ecosystem) FROM user_actions
    UNION ALL SELECT 'resources_ecosystems.ecosystem_id', ecosystem_id, ecosystem_id IN (SELECT id FROM ecosystem)
        FROM resources_ecosystems
    UNION ALL SELECT 'bookmarks.ecosystem_id', ecosystem_id, ecosystem_id IN (SELECT id FROM ecosystem) FROM bookmarks
    UNION ALL SELECT 'track_search_results.ecosystem_id', ecosystem_id, ecosystem_id IN (SELECT id FROM ecosystem)
        FROM track_search_results
    UNION ALL SELECT 'resources_ecosystems.resource_id', resource_id, resource_id IN (SELECT id FROM resources)
        FROM resources_ecosystems
    UNION ALL SELECT 'bookmarks.entity_id', entity_id,
        CASE WHEN entity_type IN ('resource', 'resources') THEN entity_id IN (SELECT id FROM resources)
             ELSE entity_id IN (SELECT id FROM platform_entities) END
        FROM bookmarks
)
SELECT link, count(*) AS rows, count(*) FILTER (WHERE k IS NULL) AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND NOT found) AS orphan_rows,
       count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND NOT found) AS orphan_keys
FROM l GROUP BY link
