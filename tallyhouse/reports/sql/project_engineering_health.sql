-- Each assignee against the peers in each of their projects.
-- uses: assignee_standings
SELECT project_id, assignee, total_issues, resolution_rate_pct, avg_days_to_resolve,
       team_avg_days_to_resolve, days_vs_team_avg, speed_vs_team, performance_tier
FROM assignee_standings
WHERE per_project
