SELECT DISTINCT env_name, split_part(spelling, '.', 1) AS package_name
FROM (SELECT env_name, unnest([name, replace(name, '-', '_')]) AS spelling
      FROM (SELECT env_name, {{spec_name}} AS name FROM env_spec_lines))
WHERE package_name <> '' AND {{is_third_party}}
