WITH counts AS (
    SELECT env_name, day, count(DISTINCT user_id) AS users FROM {{sessions}} GROUP BY ALL
), calendar AS (
    SELECT env_name, unnest((
        SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM counts))::DATE AS day
    FROM (SELECT DISTINCT env_name FROM counts)
), judged AS (
    SELECT env_name, day, coalesce(users, 0) AS active_users,
           quantile_disc(coalesce(users, 0), 0.5) OVER (
               PARTITION BY env_name, dayofweek(day) ORDER BY day
               ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS baseline
    FROM calendar LEFT JOIN counts USING (env_name, day)
)
SELECT *, if(active_users > baseline, 'spike', 'drop') AS kind
FROM judged
WHERE day >= (SELECT min(day) + 35 FROM counts)
  AND abs(active_users - baseline) >= 3
  AND greatest(active_users, baseline) >= 3 * least(active_users, baseline)
