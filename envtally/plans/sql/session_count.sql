SELECT count(*) AS session_rows FROM env_sessions
