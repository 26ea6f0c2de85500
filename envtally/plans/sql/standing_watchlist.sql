WITH watched AS (
    SELECT package_name, {{is_admitted}} AS is_tracked
    FROM unnest(['brisk_regrid', 'quenbench', 'quencore', 'tolvar']) AS listed (package_name)
), audiences AS (
    SELECT package_name, is_tracked, max(event_time) AS last_used,
           coalesce(list(DISTINCT user_id) FILTER ({{in_last_30_days}}), []) AS later,
           coalesce(list(DISTINCT user_id)
                    FILTER (day BETWEEN DATE '2025-05-01' AND DATE '2025-05-30'), []) AS earlier
    FROM watched LEFT JOIN {{uses}} USING (package_name)
    GROUP BY ALL
)
SELECT package_name, is_tracked, len(later) AS users, len(earlier) AS previous_users,
       users - len(list_intersect(later, earlier)) AS gained_users,
       previous_users - len(list_intersect(later, earlier)) AS lost_users, last_used
FROM audiences
