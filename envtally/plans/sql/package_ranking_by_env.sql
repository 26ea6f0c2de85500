SELECT *, row_number() OVER most_used_first AS package_rank
FROM {{package_usage_by_env}}
WINDOW most_used_first AS (PARTITION BY env_name ORDER BY package_uses DESC, package_name)
