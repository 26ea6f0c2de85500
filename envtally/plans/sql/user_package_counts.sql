SELECT user_id, count(DISTINCT package_name) AS unique_packages
FROM env_sessions LEFT JOIN env_packages USING (event_hash)
WHERE {{in_last_30_days}} AND env_name = 'meridian'
GROUP BY ALL
