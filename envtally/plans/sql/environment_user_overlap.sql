WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY env_name) AS users
    FROM (SELECT DISTINCT env_name, user_id FROM env_sessions)
)
SELECT a.env_name AS env_a, b.env_name AS env_b, count(*) AS shared_users,
       count(*) / (a.users + b.users - count(*)) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.env_name < b.env_name
GROUP BY a.env_name, b.env_name, a.users, b.users
HAVING count(*) >= 2
