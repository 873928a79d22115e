-- Logged against estimated time per assignee.
SELECT assignee, count(*) AS estimated_issues,
       count(*) FILTER (time_spent > original_estimate) AS overrun_issues,
       sum(original_estimate) / 3600 AS estimated_hours, sum(time_spent) / 3600 AS spent_hours,
       spent_hours / estimated_hours AS overall_ratio,
       median(time_spent / original_estimate) AS median_ratio
FROM tracker_issues
WHERE _deleted IS NOT TRUE AND resolved IS NOT NULL AND original_estimate > 0 AND time_spent > 0
GROUP BY assignee
