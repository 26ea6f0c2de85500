SELECT {{session_key}} AS event_hash, to_timestamp(epoch(day)) AS event_time, env_name, user_id,
       package_name
FROM (SELECT DISTINCT day, env_name, user_id, package_name FROM {{event_mentions}})
WHERE day IS NOT NULL
