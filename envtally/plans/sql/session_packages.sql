SELECT event_hash, event_time, env_name, user_id, package_name FROM {{uses}}
