SELECT source_file, split_part(source_file, '/', 3) AS env_name,
       split_part(source_file, '/', 4) AS path_user,
       row_number() OVER (ORDER BY env_name, path_user) AS load_order
FROM log_files
WHERE is_file AND regexp_full_match(source_file, '/logs/[^/]+/[^/]+/imports\.jsonl')
