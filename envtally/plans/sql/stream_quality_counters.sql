SELECT source_file, count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (NOT is_blank AND NOT is_object) AS bad_lines,
       count(*) FILTER (is_object AND day IS NULL) AS bad_timestamps,
       count(day) AS accepted_lines
FROM (SELECT *, {{utc_day}} AS day FROM {{parsed_log_lines}})
GROUP BY ALL
