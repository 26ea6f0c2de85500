WITH merged AS (
    SELECT event_hash, event_time, env_name, user_id, source_file, false AS is_new FROM env_sessions
    UNION ALL
    SELECT event_hash, event_time, env_name, user_id, source_file, true
    FROM {{ingest_log_tree}} ANTI JOIN env_sessions USING (event_hash)
), added AS (
    SELECT {{session_key}} AS event_hash, package_name FROM {{log_mentions}}
    EXCEPT
    SELECT event_hash, package_name FROM env_packages
)
SELECT *,
       (SELECT count(*) FROM env_packages p WHERE p.event_hash = m.event_hash) AS packages_before,
       (SELECT count(*) FROM added a WHERE a.event_hash = m.event_hash) AS packages_added
FROM merged m
