WITH mentions AS {{dump_mentions}}
SELECT 'users_only' AS mode,
       count(*) FILTER (is_accepted) AS rows_parsed,
       count(*) FILTER (NOT is_accepted) AS bad_rows,
       (SELECT count(DISTINCT (dump_file, line_no, package_name)) FROM mentions WHERE is_admitted)
           AS packages_inserted,
       (SELECT count(*) FROM mentions WHERE NOT is_admitted) AS packages_skipped_untracked,
       (SELECT count(*) FROM env_packages WHERE NOT ({{is_third_party}} AND {{is_admitted}}))
           AS packages_deleted_existing,
       (SELECT count(*) FROM {{load_allowlist}}) AS tracked_packages_count
FROM {{dump_records}}
