SELECT dump_file, line_no,
       fields.items[list_position(fields.keys, 'env_name')] ->> '$' AS env_name,
       fields.items[list_position(fields.keys, 'user_id')] ->> '$' AS user_id,
       fields.items[list_position(fields.keys, 'timestamp')] ->> '$' AS raw_timestamp,
       CASE WHEN regexp_full_match(process, '-?\d+') THEN try_cast(process AS BIGINT) END AS pid,
       fields.items[list_position(fields.keys, 'sys_executable')] ->> '$' AS sys_executable,
       fields.items[list_position(fields.keys, 'sys_prefix')] ->> '$' AS sys_prefix,
       {{text_list}} AS packages,
       fields.items[list_position(fields.keys, 'source_file')] ->> '$' AS source_file,
       CASE WHEN regexp_full_match(place, '-?\d+') THEN try_cast(place AS BIGINT) END AS source_line
FROM (
    SELECT *, fields.items[list_position(fields.keys, 'pid')]::VARCHAR AS process,
           fields.items[list_position(fields.keys, 'source_line')]::VARCHAR AS place,
           fields.items[list_position(fields.keys, 'packages')] AS listed
    FROM (
        SELECT *, {{is_strict_json}} AS is_json, {{fields}} AS fields
        FROM (SELECT *, regexp_replace(line_text, {{padding}}, '', 'g') AS line FROM dump_lines)
    )
    WHERE is_json
)
