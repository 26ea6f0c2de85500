WITH needs AS (
    SELECT * FROM {{uses}} WHERE {{is_third_party}}
), cuts AS (
    SELECT env_name, package_name,
           row_number() OVER (PARTITION BY env_name ORDER BY count(*) DESC, package_name) AS kept
    FROM needs
    GROUP BY env_name, package_name
), depths AS (
    SELECT event_hash, env_name, user_id, coalesce(depth, 0) AS depth
    FROM env_sessions LEFT JOIN (
        SELECT event_hash, max(kept) AS depth
        FROM needs JOIN cuts USING (env_name, package_name)
        GROUP BY ALL
    ) USING (event_hash)
)
SELECT env_name, package_name, kept AS packages_kept,
       count(*) FILTER (depth <= kept) AS sessions_served,
       sessions_served / count(*) AS session_share,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (depth > kept) AS users_served
FROM cuts JOIN depths USING (env_name)
GROUP BY env_name, package_name, kept
