SELECT pieces[1] AS package_name, coalesce(pieces[2], '') AS submodule,
       count(DISTINCT event_no) AS events, count(DISTINCT user_id) AS users
FROM (SELECT *, string_split(regexp_replace(unnest(packages), {{padding}}, '', 'g'), '.') AS pieces
      FROM {{numbered_events}})
WHERE pieces[1] IN {{key_packages}}
GROUP BY ALL
