SELECT env_name, count(DISTINCT user_id) AS unique_users
FROM env_sessions
WHERE {{in_last_30_days}}
GROUP BY ALL
ORDER BY unique_users DESC, env_name
