SELECT midnight AS time, env_name, count(DISTINCT user_id) AS active_users
FROM {{sessions}}
WHERE day BETWEEN DATE '2025-05-31' AND DATE '2025-06-30'
GROUP BY ALL
ORDER BY time, env_name
