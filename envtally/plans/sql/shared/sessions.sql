-- The stored sessions with their UTC periods and the fingerprint that the usage views count.
SELECT *, make_timestamp(epoch_us(event_time))::DATE AS day,
       to_timestamp(epoch(day)) AS midnight,
       date_trunc('week', day)::DATE AS week_start,
       date_trunc('month', day)::DATE AS month_start,
       [day::VARCHAR, env_name, user_id, coalesce(pid::VARCHAR, ''),
        coalesce(sys_executable, ''), coalesce(sys_prefix, '')] AS fingerprint
FROM env_sessions
