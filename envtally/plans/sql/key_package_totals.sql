SELECT env_name, package_name, count(DISTINCT user_id) AS unique_users, count(*) AS total_sessions
FROM {{uses}}
WHERE {{in_last_30_days}} AND package_name IN {{key_packages}}
GROUP BY ALL
ORDER BY total_sessions DESC, env_name, package_name
