SELECT user_id, count(DISTINCT event_hash) AS sessions,
       count(DISTINCT package_name) AS unique_packages, max(event_time) AS last_seen
FROM env_sessions LEFT JOIN env_packages USING (event_hash)
WHERE {{in_last_30_days}}
GROUP BY ALL
ORDER BY sessions DESC, user_id
LIMIT 30
