-- Unweighted means over all assignees.
-- uses: assignee_issue_summary
SELECT count(*) AS assignees, avg(avg_days_to_resolve) AS team_avg_days_to_resolve,
       avg(resolution_rate_pct) AS team_avg_resolution_rate,
       avg(total_issues) AS team_avg_total_issues
FROM assignee_issue_summary
WHERE assignee IS NOT NULL
