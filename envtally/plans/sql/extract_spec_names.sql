SELECT *
FROM (SELECT spec_file, line_no, env_name, {{spec_name}} AS spec_name FROM env_spec_lines)
WHERE spec_name <> ''
