SELECT day, env_name, count(DISTINCT user_id) AS active_users
FROM {{numbered_events}}
WHERE day IS NOT NULL
GROUP BY ALL
