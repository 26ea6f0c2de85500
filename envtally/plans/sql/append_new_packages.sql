SELECT event_hash, package_name, false AS is_new FROM env_packages
UNION ALL
SELECT DISTINCT event_hash, package_name, true
FROM staged_packages ANTI JOIN env_packages USING (event_hash, package_name)
WHERE package_name IS NOT NULL AND event_hash IN (SELECT event_hash FROM {{append_new_sessions}})
