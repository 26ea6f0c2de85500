SELECT {{session_key}} AS event_hash, midnight AS event_time, env_name, user_id,
       first(source_file ORDER BY s.inserted_at, s.event_hash) AS source_file,
       min(s.inserted_at) AS inserted_at,
       count(DISTINCT s.event_hash) AS rows_merged,
       count(DISTINCT package_name) AS package_rows
FROM {{sessions}} s LEFT JOIN env_packages USING (event_hash)
GROUP BY day, midnight, env_name, user_id
