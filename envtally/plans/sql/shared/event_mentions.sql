-- Every mention of a third-party package in a flat event, whatever its timestamp.
SELECT event_no, day, env_name, user_id, package_name
FROM (SELECT *, {{top_level}} AS package_name
      FROM (SELECT *, unnest(packages) AS mention FROM {{numbered_events}}))
WHERE package_name <> '' AND {{is_third_party}}
