SELECT midnight AS day, env_name, package_name, count(*) AS package_uses,
       count(DISTINCT user_id) AS users_using_package
FROM {{uses}}
GROUP BY midnight, env_name, package_name
