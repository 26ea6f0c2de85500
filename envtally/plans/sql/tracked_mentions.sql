SELECT package_name, count(*) AS mentions, count(DISTINCT user_id) AS users,
       count(DISTINCT env_name) AS environments
FROM {{event_mentions}}
WHERE day IS NOT NULL AND {{is_admitted}}
GROUP BY ALL
