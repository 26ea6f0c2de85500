WITH listed AS (SELECT package_name AS name FROM {{load_allowlist}}),
imported AS (
    SELECT package_name, count(*) AS mentions, count(DISTINCT user_id) AS users
    FROM {{event_mentions}}
    WHERE package_name NOT IN (FROM listed)
    GROUP BY ALL
)
SELECT package_name, min(name) AS allowlist_name, mentions, users
FROM imported JOIN listed
  ON translate(package_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ-', 'abcdefghijklmnopqrstuvwxyz_')
   = translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ-', 'abcdefghijklmnopqrstuvwxyz_')
GROUP BY ALL
