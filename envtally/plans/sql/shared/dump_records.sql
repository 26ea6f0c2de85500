SELECT *, day IS NOT NULL AND env_name IS NOT NULL AND user_id IS NOT NULL AS is_accepted
FROM (SELECT *, {{utc_day}} AS day FROM {{read_event_dump}})
