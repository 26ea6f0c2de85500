WITH chosen AS (
    SELECT source_file FROM log_files
    WHERE is_file AND modified_at >= TIMESTAMPTZ '2025-06-23 00:00:00+00'
), logged AS (
    SELECT {{session_key}} AS event_hash, to_timestamp(epoch(day)) AS event_time, env_name, user_id,
           arg_min(source_file, split_part(source_file, '/', 4)) AS source_file
    FROM {{log_events}} SEMI JOIN chosen USING (source_file)
    GROUP BY day, env_name, user_id
), merged AS (
    SELECT event_hash, event_time, env_name, user_id, source_file, false AS is_new FROM env_sessions
    UNION ALL
    SELECT *, true FROM logged ANTI JOIN env_sessions USING (event_hash)
), added AS (
    SELECT {{session_key}} AS event_hash, package_name
    FROM {{log_mentions}} SEMI JOIN chosen USING (source_file)
    EXCEPT
    SELECT event_hash, package_name FROM env_packages
)
SELECT m.*, count(package_name) AS packages_added
FROM merged m LEFT JOIN added USING (event_hash)
GROUP BY ALL
HAVING is_new OR packages_added > 0
