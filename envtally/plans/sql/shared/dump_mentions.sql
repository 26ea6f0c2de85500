-- Every mention of a third-party package in an accepted dump record.
SELECT dump_file, line_no, day, env_name, user_id, package_name, {{is_admitted}} AS is_admitted
FROM (SELECT *, {{top_level}} AS package_name
      FROM (SELECT *, unnest(packages) AS mention FROM {{dump_records}} WHERE is_accepted))
WHERE package_name <> '' AND {{is_third_party}}
