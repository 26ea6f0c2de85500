SELECT midnight AS time, package_name, count(DISTINCT user_id) AS unique_users
FROM {{uses}}
WHERE {{in_last_30_days}} AND package_name IN {{key_packages}}
GROUP BY ALL
ORDER BY time, package_name
