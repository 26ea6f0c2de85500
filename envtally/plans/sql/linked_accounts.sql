WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([user_id, folder]) AS here, unnest([folder, user_id]) AS there
    FROM (SELECT user_id,
                 coalesce(nullif(string_split(source_file, '/')[-2], ''), user_id) AS folder
          FROM flat_events)
), reach AS (
    SELECT here AS account, here FROM links
    UNION
    SELECT account, there FROM reach JOIN links USING (here)
)
SELECT account, min(here) AS group_name, count(*) AS group_size FROM reach GROUP BY ALL
