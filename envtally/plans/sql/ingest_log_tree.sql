SELECT {{session_key}} AS event_hash, to_timestamp(epoch(day)) AS event_time, env_name, user_id,
       source_file, coalesce(packages, '') AS packages
FROM (
    SELECT day, env_name, user_id,
           arg_min(source_file, split_part(source_file, '/', 4)) AS source_file
    FROM {{log_events}}
    GROUP BY ALL
) LEFT JOIN (
    SELECT day, env_name, user_id,
           string_agg(DISTINCT package_name, ',' ORDER BY package_name) AS packages
    FROM {{log_mentions}}
    GROUP BY ALL
) USING (day, env_name, user_id)
