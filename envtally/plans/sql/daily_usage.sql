SELECT midnight AS day, env_name, count(DISTINCT fingerprint) AS sessions,
       count(DISTINCT user_id) AS active_users
FROM {{sessions}}
GROUP BY midnight, env_name
