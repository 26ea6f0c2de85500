SELECT id, input_file, rows_in_file, rows_parsed, bad_rows FROM ingest_runs
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM ingest_runs) + row_number() OVER (ORDER BY dump_file),
       dump_file, count(is_accepted), count(*) FILTER (is_accepted),
       count(*) FILTER (NOT is_accepted)
FROM dump_lines LEFT JOIN {{dump_records}} USING (dump_file, line_no)
GROUP BY dump_file
