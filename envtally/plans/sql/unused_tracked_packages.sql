SELECT name AS package_name, count(event_time) AS all_time_uses, max(event_time) AS last_used
FROM (SELECT DISTINCT replace(package_name, '-', '_') AS name FROM {{load_allowlist}})
LEFT JOIN {{uses}} ON name = replace(package_name, '-', '_')
GROUP BY name
HAVING count(*) FILTER {{in_last_30_days}} = 0
