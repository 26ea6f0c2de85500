SELECT * EXCLUDE (inserted_at), false AS is_new FROM env_sessions
UNION ALL
SELECT * EXCLUDE (arrival_no), true
FROM staged_sessions ANTI JOIN env_sessions USING (event_hash)
WHERE event_hash IS NOT NULL AND event_time IS NOT NULL
  AND env_name IS NOT NULL AND user_id IS NOT NULL
QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY event_hash)
