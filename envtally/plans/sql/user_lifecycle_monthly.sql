WITH active AS (
    SELECT DISTINCT env_name, user_id, month_start,
           month_start = min(month_start) OVER (PARTITION BY env_name, user_id) AS is_first
    FROM {{sessions}}
), carried AS (
    SELECT env_name, user_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start,
           true AS was_there
    FROM active
)
SELECT env_name, month_start,
       count(*) FILTER (is_first) AS new_users,
       count(*) FILTER (NOT is_first AND was_there) AS retained_users,
       count(*) FILTER (NOT is_first AND was_there IS NULL) AS returning_users,
       count(*) FILTER (is_first IS NULL) AS lapsed_users
FROM active FULL JOIN carried USING (env_name, user_id, month_start)
WHERE month_start <= (SELECT max(month_start) FROM active)
GROUP BY ALL
