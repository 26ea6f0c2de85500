SELECT source_file, source_line,
       CASE WHEN NOT is_object THEN 'bad_line'
            WHEN regexp_replace(coalesce(raw_timestamp, ''), {{padding}}, '', 'g') = ''
            THEN 'no_timestamp'
            ELSE 'bad_timestamp' END AS reason,
       line_text
FROM (SELECT *, {{utc_day}} AS day FROM {{parsed_log_lines}})
WHERE NOT is_blank AND day IS NULL
