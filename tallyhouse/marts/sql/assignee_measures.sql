-- Issue measures per assignee, both overall and, where `per_project`, within each project.
-- uses: clean_issues
SELECT grouping(project_id) = 0 AS per_project, project_id, assignee,
       count(*) AS total_issues, count(resolved_at) AS resolved_issues,
       total_issues - resolved_issues AS open_issues,
       count(*) FILTER (priority_id = 1) AS highest_priority_count,
       count(*) FILTER (priority_id = 2) AS high_priority_count,
       count(*) FILTER (priority_id = 3) AS medium_priority_count,
       count(*) FILTER (priority_id IN (4, 5)) AS low_priority_count,
       (20 * sum(took) + sign(sum(took)) * count(took)) // (2 * nullif(count(took), 0)) / 10
           AS avg_days_to_resolve,
       median(took) AS median_days_to_resolve, max(took) AS max_days_to_resolve,
       round(sum(time_spent_hours::DECIMAL(20, 2)), 1)::DOUBLE AS total_time_spent_hours,
       (sum(estimate) + sign(sum(estimate)) * 5 * count(*)) // (10 * count(*)) / 10
           AS avg_original_estimate_hours,
       min(created_at) AS first_issue_created_at, max(created_at) AS last_issue_created_at,
       (resolved_issues / total_issues * 100)::TEXT::DECIMAL(9, 1)::DOUBLE AS resolution_rate_pct
FROM (SELECT *, resolved_at::DATE - created_at::DATE AS took,
             (original_estimate_hours * 100)::HUGEINT AS estimate
      FROM clean_issues)
GROUP BY assignee, ROLLUP (project_id)
