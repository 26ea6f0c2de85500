SELECT count(DISTINCT user_id) AS total_users FROM env_sessions WHERE {{in_last_30_days}}
