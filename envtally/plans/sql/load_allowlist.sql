SELECT DISTINCT split_part(spelling, '.', 1) AS package_name
FROM (SELECT unnest([name, replace(name, '-', '_')]) AS spelling
      FROM (SELECT {{spec_name}} AS name FROM allowlist_lines))
WHERE package_name <> '' AND {{is_third_party}}
