SELECT env_name, count(*) AS session_rows FROM env_sessions GROUP BY ALL
