SELECT if(day < DATE '2025-01-01', 'archive', 'live') AS place, month_start,
       count(DISTINCT event_hash) AS sessions, count(package_name) AS package_rows
FROM {{sessions}} LEFT JOIN env_packages USING (event_hash)
GROUP BY ALL
