SELECT *, bad_rows / nullif(rows_in_file, 0) AS bad_share,
       day - lag(day) OVER (ORDER BY day) AS days_since_previous
FROM (
    SELECT make_timestamp(epoch_us(run_at))::DATE AS day, count(*) AS runs,
           count(*) FILTER (rows_in_file = 0) AS empty_runs,
           count(*) FILTER (rows_parsed + bad_rows <> rows_in_file) AS unbalanced_runs,
           sum(rows_in_file)::BIGINT AS rows_in_file, sum(bad_rows)::BIGINT AS bad_rows
    FROM ingest_runs
    GROUP BY ALL
)
