WITH dumped AS (
    SELECT {{session_key}} AS event_hash, to_timestamp(epoch(day)) AS event_time, env_name, user_id,
           source_file
    FROM {{dump_records}}
    WHERE is_accepted
    QUALIFY row_number() OVER (PARTITION BY day, env_name, user_id ORDER BY dump_file, line_no) = 1
), merged AS (
    SELECT event_hash, event_time, env_name, user_id, source_file, false AS is_new FROM env_sessions
    UNION ALL
    SELECT *, true FROM dumped ANTI JOIN env_sessions USING (event_hash)
), added AS (
    SELECT {{session_key}} AS event_hash, package_name FROM {{dump_mentions}} WHERE is_admitted
    EXCEPT
    SELECT event_hash, package_name FROM env_packages
)
SELECT m.*, coalesce(string_agg(package_name, ',' ORDER BY package_name), '') AS packages_added
FROM merged m LEFT JOIN added USING (event_hash)
GROUP BY ALL
HAVING is_new OR count(package_name) > 0
