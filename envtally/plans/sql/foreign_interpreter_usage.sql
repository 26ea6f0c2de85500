SELECT env_name, count(*) AS events, count(*) FILTER (home IS NULL) AS unknown_events,
       count(*) FILTER (home <> env_name) AS foreign_events,
       count(DISTINCT user_id) FILTER (home <> env_name) AS foreign_users
FROM (SELECT *, nullif(regexp_extract(sys_prefix, '([^/]+)/*$', 1), '') AS home FROM flat_events)
GROUP BY ALL
