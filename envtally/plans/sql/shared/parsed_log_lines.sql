-- Every line of a proper log, with its fields.
SELECT source_file, source_line, line_text, line = '' AS is_blank, fields IS NOT NULL AS is_object,
       split_part(source_file, '/', 3) AS env_name,
       CASE WHEN coalesce(named::VARCHAR, 'null')
                 IN ('null', 'false', '0', '0.0', '-0', '-0.0', '""', '[]', '{}')
            THEN split_part(source_file, '/', 4) ELSE named ->> '$' END AS user_id,
       fields.items[list_position(fields.keys, 'timestamp')] ->> '$' AS raw_timestamp,
       CASE WHEN regexp_full_match(process::VARCHAR, '-?\d+')
            THEN try_cast(process::VARCHAR AS BIGINT) END AS pid,
       fields.items[list_position(fields.keys, 'sys_executable')] ->> '$' AS sys_executable,
       fields.items[list_position(fields.keys, 'sys_prefix')] ->> '$' AS sys_prefix,
       {{text_list}} AS packages
FROM (
    SELECT *, fields.items[list_position(fields.keys, 'user')] AS named,
           fields.items[list_position(fields.keys, 'pid')] AS process,
           fields.items[list_position(fields.keys, 'packages')] AS listed
    FROM (
        SELECT *, {{is_strict_json}} AS is_json, {{fields}} AS fields
        FROM (SELECT *, regexp_replace(line_text, {{padding}}, '', 'g') AS line FROM log_lines)
        WHERE regexp_full_match(source_file, '/logs/[^/]+/[^/]+/imports\.jsonl')
    )
)
