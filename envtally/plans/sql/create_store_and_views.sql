SELECT 'env_sessions' AS relation_name, 'table' AS kind, count(*) AS row_count FROM env_sessions
UNION ALL SELECT 'env_packages', 'table', count(*) FROM env_packages
UNION ALL SELECT 'ingest_runs', 'table', count(*) FROM ingest_runs
UNION ALL SELECT 'daily_usage', 'view', count(*) FROM {{daily_usage}}
UNION ALL SELECT 'package_daily_usage', 'view', count(*) FROM {{package_daily_usage}}
UNION ALL SELECT 'usage_daily', 'view', count(*) FROM {{usage_daily}}
UNION ALL SELECT 'usage_weekly', 'view', count(*) FROM {{usage_weekly}}
UNION ALL SELECT 'usage_monthly', 'view', count(*) FROM {{usage_monthly}}
UNION ALL SELECT 'usage_daily_total', 'view', count(*) FROM {{usage_daily_total}}
UNION ALL SELECT 'usage_weekly_total', 'view', count(*) FROM {{usage_weekly_total}}
UNION ALL SELECT 'usage_monthly_total', 'view', count(*) FROM {{usage_monthly_total}}
UNION ALL SELECT 'package_usage_by_env', 'view', count(*) FROM {{package_usage_by_env}}
UNION ALL SELECT 'package_ranking_by_env', 'view', count(*) FROM {{package_ranking_by_env}}
