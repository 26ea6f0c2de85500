WITH selected AS (
    SELECT * FROM {{sessions}} WHERE {{in_last_30_days}} AND env_name = 'meridian'
), watched AS (
    SELECT * FROM selected JOIN env_packages USING (event_hash)
    WHERE package_name IN {{key_packages}}
)
SELECT 'active_users_series' AS panel, time, env_name, NULL::VARCHAR AS item,
       active_users AS measure
FROM {{active_users_series}} WHERE env_name = 'meridian'
UNION ALL
SELECT 'sessions_series', time, env_name, NULL, sessions FROM {{sessions_series}}
UNION ALL
(SELECT 'top_users', NULL, NULL, user_id, count(*) FROM selected
 GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 30)
UNION ALL
SELECT 'unique_users_by_env', NULL, env_name, NULL, count(DISTINCT user_id) FROM selected
GROUP BY env_name
UNION ALL
SELECT 'all_packages_by_env', NULL, env_name, package_name, package_uses
FROM {{all_packages_by_env}}
UNION ALL
SELECT 'key_package_series', midnight, NULL, package_name, count(DISTINCT user_id) FROM watched
GROUP BY midnight, package_name
UNION ALL
SELECT 'key_package_totals', NULL, env_name, package_name, count(*) FROM watched
GROUP BY env_name, package_name
UNION ALL
SELECT 'total_users', NULL, NULL, NULL, total_users FROM {{total_users}}
