SELECT package_name, count(*) AS rows_added, min(day) AS first_day, max(day) AS last_day
FROM (
    SELECT DISTINCT {{session_key}} AS event_hash, package_name, day
    FROM {{event_mentions}}
    WHERE day IS NOT NULL
      AND package_name IN (SELECT package_name FROM {{declared_names}} EXCEPT {{load_allowlist}})
)
SEMI JOIN env_sessions USING (event_hash)
ANTI JOIN env_packages USING (event_hash, package_name)
GROUP BY ALL
