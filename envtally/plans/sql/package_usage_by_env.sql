SELECT env_name, package_name, count(*) AS package_uses FROM {{uses}} GROUP BY ALL
