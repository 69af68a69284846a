WITH weeks AS (
    SELECT user_id, date_trunc('week', timestamp)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM clean_orders WHERE timestamp IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since,
       count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
