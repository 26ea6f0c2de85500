SELECT env_name,
       count(DISTINCT event_hash) FILTER (NOT goes) AS sessions_kept,
       count(DISTINCT event_hash) FILTER (goes) AS sessions_deleted,
       count(package_name) FILTER (NOT goes) AS packages_kept,
       count(package_name) FILTER (goes) AS packages_deleted
FROM (
    SELECT *, user_id = 'svc_nightly' OR coalesce(source_file, '') LIKE '/mnt/west/%' AS goes
    FROM env_sessions
) LEFT JOIN env_packages USING (event_hash)
GROUP BY ALL
