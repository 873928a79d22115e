-- Each assignee's issues once their feed is taken in.
-- uses: issue_versions
SELECT assignee, count(*) AS total_issues, count(resolved) AS resolved_issues,
       total_issues - resolved_issues AS open_issues,
       count(*) FILTER (resolved IS NULL AND priority IN (1, 2)) AS open_high_priority,
       (resolved_issues / total_issues * 100)::TEXT::DECIMAL(9, 1)::DOUBLE AS resolution_rate_pct
FROM issue_versions
WHERE winner AND _deleted IS NOT TRUE
GROUP BY assignee
