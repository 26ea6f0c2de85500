WITH merged AS (
    SELECT event_hash, event_time, env_name, is_new FROM {{reingest_log_tree}}
    UNION
    SELECT event_hash, event_time, env_name, is_new FROM {{upload_event_dump}}
), added AS (
    SELECT {{session_key}} AS event_hash, package_name FROM {{log_mentions}}
    UNION
    SELECT {{session_key}}, package_name FROM {{dump_mentions}} WHERE is_admitted
    EXCEPT
    SELECT event_hash, package_name FROM env_packages
), counted AS (
    SELECT *, (SELECT count(*) FROM env_packages p WHERE p.event_hash = m.event_hash) AS had,
           (SELECT count(*) FROM added a WHERE a.event_hash = m.event_hash) AS gained
    FROM merged m
)
SELECT make_timestamp(epoch_us(event_time))::DATE AS day, env_name, count(*) AS sessions,
       sum(had + gained)::BIGINT AS package_rows, count(*) FILTER (is_new) AS sessions_added,
       sum(gained)::BIGINT AS packages_added, 2::BIGINT AS runs_added
FROM counted
GROUP BY ALL
