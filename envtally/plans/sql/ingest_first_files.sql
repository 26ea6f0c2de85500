WITH chosen AS (SELECT source_file, load_order FROM {{list_log_files}} WHERE load_order <= 50)
SELECT {{session_key}} AS event_hash, to_timestamp(epoch(day)) AS event_time, env_name, user_id,
       source_file, coalesce(packages, '') AS packages
FROM (
    SELECT day, env_name, user_id, arg_min(source_file, load_order) AS source_file
    FROM {{log_events}} JOIN chosen USING (source_file)
    GROUP BY ALL
) LEFT JOIN (
    SELECT day, env_name, user_id,
           string_agg(DISTINCT package_name, ',' ORDER BY package_name) AS packages
    FROM {{log_mentions}} JOIN chosen USING (source_file)
    GROUP BY ALL
) USING (day, env_name, user_id)
