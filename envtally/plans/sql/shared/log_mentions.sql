-- The tracked packages of the accepted logged events.
SELECT DISTINCT day, env_name, user_id, source_file, package_name
FROM (SELECT *, {{top_level}} AS package_name
      FROM (SELECT *, unnest(packages) AS mention FROM {{log_events}}))
WHERE package_name <> '' AND {{is_third_party}} AND {{is_admitted}}
