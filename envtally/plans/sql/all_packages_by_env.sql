SELECT *
FROM {{package_ranking_by_env}}
WHERE env_name = 'meridian' AND NOT starts_with(package_name, '_')
ORDER BY package_rank
