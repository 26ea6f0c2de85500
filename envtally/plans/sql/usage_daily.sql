SELECT day AS period_start, env_name, count(DISTINCT fingerprint) AS sessions,
       count(DISTINCT user_id) AS unique_users
FROM {{sessions}}
GROUP BY ALL
