SELECT DISTINCT env_name
FROM env_sessions
ORDER BY env_name
