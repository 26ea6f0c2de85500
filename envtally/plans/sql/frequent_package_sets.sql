WITH RECURSIVE items AS {{basket_items}},
total AS (SELECT count(DISTINCT event_hash) AS n FROM items),
singles AS (
    SELECT package_name, list(event_hash) AS holders
    FROM items
    GROUP BY ALL
    HAVING count(*) >= 5 AND count(*) * 100 >= (FROM total)
), grown AS (
    SELECT [package_name] AS names, holders FROM singles
    UNION ALL
    SELECT list_append(names, package_name), list_intersect(g.holders, s.holders) AS common
    FROM grown g JOIN singles s ON package_name > names[-1]
    WHERE len(common) >= 5 AND len(common) * 100 >= (FROM total)
)
SELECT array_to_string([replace(replace(n, '\', '\\'), ',', '\,') FOR n IN names], ',') AS packages,
       len(names) AS set_size, len(holders) AS sessions,
       len(holders) / (FROM total) AS support
FROM grown
WHERE len(names) >= 2
