SELECT *, (sum(new_users) OVER (PARTITION BY package_name ORDER BY week_start))::BIGINT
              AS total_users
FROM (
    SELECT package_name, week_start, count(*) AS new_users
    FROM (SELECT package_name, user_id, min(week_start) AS week_start FROM {{uses}} GROUP BY ALL)
    GROUP BY ALL
)
