-- The engineering mart.
-- uses: assignee_standings
SELECT assignee, total_issues, open_issues, resolved_issues, resolution_rate_pct,
       COLUMNS('_priority_count$'),
       ((highest_priority_count + high_priority_count) / total_issues * 100)
           ::TEXT::DECIMAL(9, 1)::DOUBLE AS high_priority_pct,
       COLUMNS('_days_to_resolve$'), days_vs_team_avg, speed_vs_team,
       COLUMNS('_hours$'), COLUMNS('_created_at$'), performance_tier
FROM assignee_standings
WHERE NOT per_project
