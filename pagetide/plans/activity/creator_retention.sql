-- Active users per cohort and day.
WITH cohorts AS (
    SELECT user_id, cohort_date, count(*) OVER (PARTITION BY cohort_date) AS cohort_users
    FROM (SELECT user_id, min(created_at)::DATE AS cohort_date FROM for_user GROUP BY user_id)
)
SELECT cohort_date, (created_at::DATE - cohort_date)::INT AS days_later, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM for_user
JOIN cohorts USING (user_id)
GROUP BY cohort_date, days_later, cohort_users
