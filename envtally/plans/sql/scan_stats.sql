SELECT (SELECT count(*) FROM {{list_log_files}}) AS files,
       count(*) FILTER (is_object) AS events,
       count(*) FILTER (NOT is_object AND NOT is_blank) AS bad_lines
FROM {{parsed_log_lines}}
