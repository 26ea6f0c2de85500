SELECT env_name, max(day) AS last_day, DATE '2025-06-30' - max(day) AS idle_days,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (last_visit >= DATE '2025-04-01') AS users_active_elsewhere
FROM (SELECT *, max(day) OVER (PARTITION BY user_id) AS last_visit FROM {{sessions}})
GROUP BY env_name
HAVING max(day) < DATE '2025-04-01'
