SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days,
       count(DISTINCT (day, env_name)) AS sessions,
       first(env_name ORDER BY day DESC, env_name) AS last_env
FROM {{numbered_events}}
WHERE day IS NOT NULL
GROUP BY ALL
