SELECT source_file, source_line, raw_timestamp, day, day IS NULL AS is_bad FROM {{numbered_events}}
