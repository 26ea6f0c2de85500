SELECT {{session_key}} AS event_hash, to_timestamp(epoch(day)) AS event_time, env_name, user_id,
       coalesce(string_agg(DISTINCT package_name, ',' ORDER BY package_name), '') AS packages
FROM (SELECT DISTINCT day, env_name, user_id FROM {{dump_records}} WHERE is_accepted)
LEFT JOIN (SELECT * FROM {{dump_mentions}} WHERE is_admitted) USING (day, env_name, user_id)
GROUP BY day, env_name, user_id
