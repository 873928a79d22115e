-- Active users per month of first sign-in and months since.
-- uses: timed_sessions
WITH visits AS (
    SELECT user_id, min(signed_in_at) OVER (PARTITION BY user_id) AS first_at,
           strftime(first_at, '%Y-%m') AS cohort_month,
           date_diff('month', first_at, signed_in_at)::INTEGER AS months_since
    FROM timed_sessions
    WHERE user_id IS NOT NULL AND signed_in_at IS NOT NULL
)
SELECT cohort_month, months_since, count(DISTINCT user_id) AS active_users, cohort_users,
       (active_users / cohort_users * 100)::TEXT::DECIMAL(9, 1)::DOUBLE AS retention_pct
FROM visits
JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_users
