SELECT day, {{top_level}} AS package_name, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT (env_name, user_id)) AS sessions
FROM (SELECT *, unnest(packages) AS mention FROM {{numbered_events}})
WHERE day IS NOT NULL AND package_name IN {{key_packages}}
GROUP BY ALL
