SELECT date_trunc('month', day)::DATE AS month_start, env_name,
       count(*) FILTER (is_logged AND is_stored) AS in_both,
       count(*) FILTER (is_stored IS NULL) AS only_logged,
       count(*) FILTER (is_logged IS NULL) AS only_stored
FROM (SELECT DISTINCT day, env_name, user_id, true AS is_logged FROM {{log_events}})
FULL JOIN (SELECT DISTINCT day, env_name, user_id, true AS is_stored FROM {{sessions}})
    USING (day, env_name, user_id)
GROUP BY ALL
