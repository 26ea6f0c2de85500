WITH cohorts AS (
    SELECT user_id, min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_start)) AS cohort_users
    FROM {{sessions}}
    GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, month_start) AS months_since, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM {{sessions}} JOIN cohorts USING (user_id)
GROUP BY cohort_month, month_start, cohort_users
