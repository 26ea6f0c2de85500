WITH visits AS (SELECT DISTINCT day AS visit, user_id FROM {{sessions}}),
calendar AS (
    SELECT unnest(generate_series(min(visit), max(visit), INTERVAL 1 DAY))::DATE AS day FROM visits
)
SELECT day, count(DISTINCT user_id) FILTER (visit = day) AS users_1d,
       count(DISTINCT user_id) FILTER (visit > day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM calendar LEFT JOIN visits ON visit BETWEEN day - 29 AND day
GROUP BY ALL
