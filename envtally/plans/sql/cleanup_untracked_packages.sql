SELECT package_name,
       CASE WHEN starts_with(package_name, '_') THEN 'private'
            WHEN package_name IN (FROM stdlib_modules) THEN 'stdlib'
            WHEN NOT {{is_admitted}} THEN 'untracked'
            ELSE 'kept' END AS verdict,
       rows_before,
       if({{is_third_party}} AND {{is_admitted}}, rows_before, 0) AS rows_after
FROM (SELECT package_name, count(*) AS rows_before FROM env_packages GROUP BY ALL)
