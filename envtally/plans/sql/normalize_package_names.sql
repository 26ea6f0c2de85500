SELECT package_name, count(*) AS mentions, count(DISTINCT event_no) AS events
FROM {{event_mentions}}
GROUP BY ALL
