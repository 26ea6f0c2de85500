SELECT day, env_name, count(DISTINCT fingerprint) AS sessions,
       count(DISTINCT user_id) AS active_users,
       CASE WHEN NOT bool_or(is_early) THEN 'new'
            WHEN count(DISTINCT fingerprint) FILTER (is_early) = sessions
             AND count(DISTINCT user_id) FILTER (is_early) = active_users THEN 'same'
            ELSE 'changed' END AS status
FROM (SELECT *, inserted_at < TIMESTAMPTZ '2025-06-01 00:00:00+00' AS is_early FROM {{sessions}})
GROUP BY day, env_name
