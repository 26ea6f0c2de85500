SELECT {{session_key}} AS event_hash, to_timestamp(epoch(day)) AS event_time, env_name, user_id,
       NULL::BIGINT AS pid, NULL::VARCHAR AS sys_executable, NULL::VARCHAR AS sys_prefix,
       array_to_string(min(string_split(source_file, '/')), '/') AS source_file,
       NULL::BIGINT AS source_line
FROM {{numbered_events}}
WHERE day IS NOT NULL
GROUP BY day, env_name, user_id
