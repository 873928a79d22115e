-- The open backlog per project and priority on 1 March 2024.
-- uses: clean_issues
SELECT project_id, priority_label, count(*) AS open_issues,
       count(*) - count(assignee) AS unassigned_issues,
       count(*) FILTER (due_date < DATE '2024-03-01') AS overdue_issues,
       median(days_to_resolve) AS median_age_days, max(days_to_resolve) AS max_age_days,
       sum(remaining_estimate_hours::DECIMAL(20, 2))::DOUBLE AS remaining_hours
FROM clean_issues
WHERE NOT is_resolved
GROUP BY ALL
