-- Rows, whole-row repeats, NULL and distinct counts of every column of the twelve raw tables.
SELECT 'ecosystem' AS table_name, 'id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM ecosystem)) AS distinct_rows, count(*) - count(id) AS null_values, count(DISTINCT id) AS distinct_values, count(*) - count(DISTINCT id) AS key_repeats FROM ecosystem
UNION ALL
SELECT 'ecosystem' AS table_name, 'name' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM ecosystem)) AS distinct_rows, count(*) - count(name) AS null_values, count(DISTINCT name) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM ecosystem
UNION ALL
SELECT 'users' AS table_name, 'id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS distinct_rows, count(*) - count(id) AS null_values, count(DISTINCT id) AS distinct_values, count(*) - count(DISTINCT id) AS key_repeats FROM users
UNION ALL
SELECT 'users' AS table_name, 'email' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS distinct_rows, count(*) - count(email) AS null_values, count(DISTINCT email) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM users
UNION ALL
SELECT 'users' AS table_name, 'created_at' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS distinct_rows, count(*) - count(created_at) AS null_values, count(DISTINCT created_at) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM users
UNION ALL
SELECT 'users' AS table_name, 'verified_at' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS distinct_rows, count(*) - count(verified_at) AS null_values, count(DISTINCT verified_at) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM users
UNION ALL
SELECT 'users' AS table_name, 'last_login' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS distinct_rows, count(*) - count(last_login) AS null_values, count(DISTINCT last_login) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM users
UNION ALL
SELECT 'users' AS table_name, 'deleted_at' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS distinct_rows, count(*) - count(deleted_at) AS null_values, count(DISTINCT deleted_at) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM users
UNION ALL
SELECT 'users_ecosystems' AS table_name, 'user_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM users_ecosystems)) AS distinct_rows, count(*) - count(user_id) AS null_values, count(DISTINCT user_id) AS distinct_values, count(*) - count(DISTINCT user_id) AS key_repeats FROM users_ecosystems
UNION ALL
SELECT 'users_ecosystems' AS table_name, 'ecosystem_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM users_ecosystems)) AS distinct_rows, count(*) - count(ecosystem_id) AS null_values, count(DISTINCT ecosystem_id) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM users_ecosystems
UNION ALL
SELECT 'users_stakeholder_groups_profile' AS table_name, 'user_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM users_stakeholder_groups_profile)) AS distinct_rows, count(*) - count(user_id) AS null_values, count(DISTINCT user_id) AS distinct_values, count(*) - count(DISTINCT user_id) AS key_repeats FROM users_stakeholder_groups_profile
UNION ALL
SELECT 'users_stakeholder_groups_profile' AS table_name, 'stakeholder_group_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM users_stakeholder_groups_profile)) AS distinct_rows, count(*) - count(stakeholder_group_id) AS null_values, count(DISTINCT stakeholder_group_id) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM users_stakeholder_groups_profile
UNION ALL
SELECT 'users_stakeholder_groups_profile' AS table_name, 'label' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM users_stakeholder_groups_profile)) AS distinct_rows, count(*) - count(label) AS null_values, count(DISTINCT label) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM users_stakeholder_groups_profile
UNION ALL
SELECT 'track_visitors' AS table_name, 'id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM track_visitors)) AS distinct_rows, count(*) - count(id) AS null_values, count(DISTINCT id) AS distinct_values, count(*) - count(DISTINCT id) AS key_repeats FROM track_visitors
UNION ALL
SELECT 'track_visitors' AS table_name, 'user_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM track_visitors)) AS distinct_rows, count(*) - count(user_id) AS null_values, count(DISTINCT user_id) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM track_visitors
UNION ALL
SELECT 'track_visitors' AS table_name, 'first_visit_on' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM track_visitors)) AS distinct_rows, count(*) - count(first_visit_on) AS null_values, count(DISTINCT first_visit_on) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM track_visitors
UNION ALL
SELECT 'track_visitors' AS table_name, 'page_views_count' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM track_visitors)) AS distinct_rows, count(*) - count(page_views_count) AS null_values, count(DISTINCT page_views_count) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM track_visitors
UNION ALL
SELECT 'track_visitors' AS table_name, 'visits_count' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM track_visitors)) AS distinct_rows, count(*) - count(visits_count) AS null_values, count(DISTINCT visits_count) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM track_visitors
UNION ALL
SELECT 'track_visitors' AS table_name, 'lifespan_days' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM track_visitors)) AS distinct_rows, count(*) - count(lifespan_days) AS null_values, count(DISTINCT lifespan_days) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM track_visitors
UNION ALL
SELECT 'user_actions' AS table_name, 'id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM user_actions)) AS distinct_rows, count(*) - count(id) AS null_values, count(DISTINCT id) AS distinct_values, count(*) - count(DISTINCT id) AS key_repeats FROM user_actions
UNION ALL
SELECT 'user_actions' AS table_name, 'user_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM user_actions)) AS distinct_rows, count(*) - count(user_id) AS null_values, count(DISTINCT user_id) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM user_actions
UNION ALL
SELECT 'user_actions' AS table_name, 'ecosystem_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM user_actions)) AS distinct_rows, count(*) - count(ecosystem_id) AS null_values, count(DISTINCT ecosystem_id) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM user_actions
UNION ALL
SELECT 'user_actions' AS table_name, 'action' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM user_actions)) AS distinct_rows, count(*) - count(action) AS null_values, count(DISTINCT action) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM user_actions
UNION ALL
SELECT 'user_actions' AS table_name, 'created_at' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM user_actions)) AS distinct_rows, count(*) - count(created_at) AS null_values, count(DISTINCT created_at) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM user_actions
UNION ALL
SELECT 'platform_entities' AS table_name, 'id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM platform_entities)) AS distinct_rows, count(*) - count(id) AS null_values, count(DISTINCT id) AS distinct_values, count(*) - count(DISTINCT id) AS key_repeats FROM platform_entities
UNION ALL
SELECT 'platform_entities' AS table_name, 'entity_type' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM platform_entities)) AS distinct_rows, count(*) - count(entity_type) AS null_values, count(DISTINCT entity_type) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM platform_entities
UNION ALL
SELECT 'platform_entities' AS table_name, 'created_at' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM platform_entities)) AS distinct_rows, count(*) - count(created_at) AS null_values, count(DISTINCT created_at) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM platform_entities
UNION ALL
SELECT 'platform_entities' AS table_name, 'deleted_at' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM platform_entities)) AS distinct_rows, count(*) - count(deleted_at) AS null_values, count(DISTINCT deleted_at) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM platform_entities
UNION ALL
SELECT 'resources' AS table_name, 'id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM resources)) AS distinct_rows, count(*) - count(id) AS null_values, count(DISTINCT id) AS distinct_values, count(*) - count(DISTINCT id) AS key_repeats FROM resources
UNION ALL
SELECT 'resources' AS table_name, 'category_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM resources)) AS distinct_rows, count(*) - count(category_id) AS null_values, count(DISTINCT category_id) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM resources
UNION ALL
SELECT 'resources' AS table_name, 'category_name' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM resources)) AS distinct_rows, count(*) - count(category_name) AS null_values, count(DISTINCT category_name) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM resources
UNION ALL
SELECT 'resources' AS table_name, 'created_by' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM resources)) AS distinct_rows, count(*) - count(created_by) AS null_values, count(DISTINCT created_by) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM resources
UNION ALL
SELECT 'resources' AS table_name, 'created_at' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM resources)) AS distinct_rows, count(*) - count(created_at) AS null_values, count(DISTINCT created_at) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM resources
UNION ALL
SELECT 'resources' AS table_name, 'published_at' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM resources)) AS distinct_rows, count(*) - count(published_at) AS null_values, count(DISTINCT published_at) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM resources
UNION ALL
SELECT 'resources' AS table_name, 'deleted_at' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM resources)) AS distinct_rows, count(*) - count(deleted_at) AS null_values, count(DISTINCT deleted_at) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM resources
UNION ALL
SELECT 'resources_ecosystems' AS table_name, 'resource_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM resources_ecosystems)) AS distinct_rows, count(*) - count(resource_id) AS null_values, count(DISTINCT resource_id) AS distinct_values, count(*) - count(DISTINCT resource_id) AS key_repeats FROM resources_ecosystems
UNION ALL
SELECT 'resources_ecosystems' AS table_name, 'ecosystem_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM resources_ecosystems)) AS distinct_rows, count(*) - count(ecosystem_id) AS null_values, count(DISTINCT ecosystem_id) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM resources_ecosystems
UNION ALL
SELECT 'bookmarks' AS table_name, 'user_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM bookmarks)) AS distinct_rows, count(*) - count(user_id) AS null_values, count(DISTINCT user_id) AS distinct_values, count(*) - count(DISTINCT user_id) AS key_repeats FROM bookmarks
UNION ALL
SELECT 'bookmarks' AS table_name, 'ecosystem_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM bookmarks)) AS distinct_rows, count(*) - count(ecosystem_id) AS null_values, count(DISTINCT ecosystem_id) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM bookmarks
UNION ALL
SELECT 'bookmarks' AS table_name, 'entity_type' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM bookmarks)) AS distinct_rows, count(*) - count(entity_type) AS null_values, count(DISTINCT entity_type) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM bookmarks
UNION ALL
SELECT 'bookmarks' AS table_name, 'entity_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM bookmarks)) AS distinct_rows, count(*) - count(entity_id) AS null_values, count(DISTINCT entity_id) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM bookmarks
UNION ALL
SELECT 'bookmarks' AS table_name, 'created_at' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM bookmarks)) AS distinct_rows, count(*) - count(created_at) AS null_values, count(DISTINCT created_at) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM bookmarks
UNION ALL
SELECT 'track_search_results' AS table_name, 'ecosystem_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM track_search_results)) AS distinct_rows, count(*) - count(ecosystem_id) AS null_values, count(DISTINCT ecosystem_id) AS distinct_values, count(*) - count(DISTINCT ecosystem_id) AS key_repeats FROM track_search_results
UNION ALL
SELECT 'track_search_results' AS table_name, 'created_by' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM track_search_results)) AS distinct_rows, count(*) - count(created_by) AS null_values, count(DISTINCT created_by) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM track_search_results
UNION ALL
SELECT 'track_search_results' AS table_name, 'query' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM track_search_results)) AS distinct_rows, count(*) - count(query) AS null_values, count(DISTINCT query) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM track_search_results
UNION ALL
SELECT 'track_search_results' AS table_name, 'results_count' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM track_search_results)) AS distinct_rows, count(*) - count(results_count) AS null_values, count(DISTINCT results_count) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM track_search_results
UNION ALL
SELECT 'track_search_results' AS table_name, 'created_at' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM track_search_results)) AS distinct_rows, count(*) - count(created_at) AS null_values, count(DISTINCT created_at) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM track_search_results
UNION ALL
SELECT 'notification_user' AS table_name, 'id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM notification_user)) AS distinct_rows, count(*) - count(id) AS null_values, count(DISTINCT id) AS distinct_values, count(*) - count(DISTINCT id) AS key_repeats FROM notification_user
UNION ALL
SELECT 'notification_user' AS table_name, 'notification_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM notification_user)) AS distinct_rows, count(*) - count(notification_id) AS null_values, count(DISTINCT notification_id) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM notification_user
UNION ALL
SELECT 'notification_user' AS table_name, 'template' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM notification_user)) AS distinct_rows, count(*) - count(template) AS null_values, count(DISTINCT template) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM notification_user
UNION ALL
SELECT 'notification_user' AS table_name, 'user_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM notification_user)) AS distinct_rows, count(*) - count(user_id) AS null_values, count(DISTINCT user_id) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM notification_user
UNION ALL
SELECT 'notification_user' AS table_name, 'sent_at' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM notification_user)) AS distinct_rows, count(*) - count(sent_at) AS null_values, count(DISTINCT sent_at) AS distinct_values, CAST(NULL AS BIGINT) AS key_repeats FROM notification_user
