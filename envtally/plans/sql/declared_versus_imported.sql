SELECT env_name, name AS package_name,
       CASE WHEN users IS NULL THEN 'unused' WHEN is_declared THEN 'used' ELSE 'undeclared' END
           AS status,
       coalesce(users, 0) AS users
FROM (
    SELECT DISTINCT env_name, replace(package_name, '-', '_') AS name, true AS is_declared
    FROM {{declared_names}}
) FULL JOIN (
    SELECT env_name, replace(package_name, '-', '_') AS name, count(DISTINCT user_id) AS users
    FROM {{event_mentions}}
    GROUP BY ALL
) USING (env_name, name)
WHERE env_name IN (SELECT env_name FROM env_spec_lines)
