WITH items AS (SELECT *, count(*) OVER (PARTITION BY package_name) AS uses FROM {{basket_items}})
SELECT a.package_name AS package_a, b.package_name AS package_b, count(*) AS sessions,
       count(*) / (a.uses + b.uses - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT event_hash) FROM items) / (a.uses * b.uses) AS lift
FROM items a JOIN items b ON a.event_hash = b.event_hash AND a.package_name < b.package_name
GROUP BY a.package_name, b.package_name, a.uses, b.uses
HAVING count(*) >= 5
