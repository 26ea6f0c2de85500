SELECT event_hash, event_time, env_name, user_id, is_new,
       packages_before + packages_added AS package_rows
FROM {{reingest_log_tree}}
