WITH session_rows AS (
    SELECT 'store' AS area, event_hash, event_time, env_name, user_id FROM env_sessions
    UNION ALL
    SELECT 'staged', event_hash, event_time, env_name, user_id FROM staged_sessions
), package_rows AS (
    SELECT 'store' AS area, event_hash, package_name FROM env_packages
    UNION ALL
    SELECT 'staged', event_hash, package_name FROM staged_packages
), counted AS (
    SELECT area,
           (SELECT count(event_hash) - count(DISTINCT event_hash) FROM session_rows s
            WHERE s.area = a.area) AS duplicate_session_key,
           (SELECT count(*) - count(DISTINCT (event_hash, package_name)) FROM package_rows p
            WHERE p.area = a.area AND event_hash IS NOT NULL AND package_name IS NOT NULL)
               AS duplicate_package_key,
           (SELECT count(*) FROM session_rows s
            WHERE s.area = a.area AND (event_hash IS NULL OR event_time IS NULL
                                       OR env_name IS NULL OR user_id IS NULL))
               AS null_session_field,
           (SELECT count(*) FROM package_rows p
            WHERE p.area = a.area AND (event_hash IS NULL OR package_name IS NULL))
               AS null_package_field,
           (SELECT count(event_hash)
            FROM package_rows p ANTI JOIN session_rows USING (area, event_hash)
            WHERE p.area = a.area) AS orphan_package
    FROM (VALUES ('store'), ('staged')) a(area)
)
UNPIVOT counted ON COLUMNS(* EXCLUDE (area)) INTO NAME rule VALUE violations
