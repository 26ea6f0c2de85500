-- The logged events that a load accepts.
SELECT * FROM (SELECT *, {{utc_day}} AS day FROM {{dump_log_tree}}) WHERE day IS NOT NULL
