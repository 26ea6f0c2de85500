WITH RECURSIVE links AS (
    SELECT unnest([package_a, package_b]) AS here, unnest([package_b, package_a]) AS there
    FROM {{package_co_usage}}
    WHERE jaccard >= 0.25
), reach AS (
    SELECT package_name, package_name AS here FROM {{basket_items}}
    UNION
    SELECT package_name, there FROM reach JOIN links USING (here)
)
SELECT package_name, min(here) AS stack_name, count(*) AS stack_size FROM reach GROUP BY ALL
