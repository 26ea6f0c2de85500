WITH main AS (
    SELECT user_id, month_start, env_name
    FROM {{sessions}}
    GROUP BY user_id, month_start, env_name
    QUALIFY row_number() OVER (
        PARTITION BY user_id, month_start ORDER BY count(DISTINCT day) DESC, env_name) = 1
)
SELECT later.month_start, earlier.env_name AS from_env, later.env_name AS to_env, count(*) AS users
FROM main earlier JOIN main later USING (user_id)
WHERE later.month_start = earlier.month_start + INTERVAL 1 MONTH
  AND later.env_name <> earlier.env_name
GROUP BY ALL
