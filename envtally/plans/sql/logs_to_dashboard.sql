WITH added AS MATERIALIZED (
    SELECT event_hash, event_time, env_name, user_id FROM {{reingest_log_tree}} WHERE is_new
), merged_sessions AS (
    FROM env_sessions UNION ALL BY NAME FROM added
), merged_packages AS MATERIALIZED (
    SELECT event_hash, package_name FROM env_packages
    UNION
    SELECT {{session_key}}, package_name FROM {{log_mentions}}
), stored AS (
    WITH env_sessions AS (FROM merged_sessions) FROM {{sessions}}
), whole_days AS (
    FROM stored WHERE day BETWEEN DATE '2025-05-31' AND DATE '2025-06-30'
), selected AS (
    FROM stored WHERE {{in_last_30_days}}
), watched AS (
    FROM selected JOIN merged_packages USING (event_hash) WHERE package_name IN {{key_packages}}
)
SELECT 'active_users_series' AS panel, midnight AS time, env_name, NULL::VARCHAR AS item,
       count(DISTINCT user_id) AS measure
FROM whole_days GROUP BY midnight, env_name
UNION ALL
SELECT 'sessions_series', midnight, env_name, NULL, count(DISTINCT fingerprint) FROM whole_days
GROUP BY midnight, env_name
UNION ALL
(SELECT 'top_users', NULL, NULL, user_id, count(*) FROM selected
 GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 30)
UNION ALL
SELECT 'unique_users_by_env', NULL, env_name, NULL, count(DISTINCT user_id) FROM selected
GROUP BY env_name
UNION ALL
SELECT 'all_packages_by_env', NULL, env_name, package_name, count(*)
FROM stored JOIN merged_packages USING (event_hash)
WHERE NOT starts_with(package_name, '_')
GROUP BY env_name, package_name
UNION ALL
SELECT 'key_package_series', midnight, NULL, package_name, count(DISTINCT user_id) FROM watched
GROUP BY midnight, package_name
UNION ALL
SELECT 'key_package_totals', NULL, env_name, package_name, count(*) FROM watched
GROUP BY env_name, package_name
UNION ALL
SELECT 'total_users', NULL, NULL, NULL, count(DISTINCT user_id) FROM selected
