WITH monthly AS (
    SELECT month_start, package_name, count(DISTINCT user_id) AS users FROM {{uses}} GROUP BY ALL
), everyone AS (
    SELECT month_start, count(DISTINCT user_id) AS all_users FROM {{sessions}} GROUP BY ALL
)
SELECT m.*, m.users / all_users AS user_share, m.users - coalesce(earlier.users, 0) AS user_change
FROM monthly m
JOIN everyone USING (month_start)
LEFT JOIN monthly earlier
  ON earlier.package_name = m.package_name
 AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
