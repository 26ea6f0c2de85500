SELECT env_name, user_id, raw_timestamp, pid, sys_executable, sys_prefix, packages,
       source_file, source_line
FROM {{parsed_log_lines}}
WHERE is_object
