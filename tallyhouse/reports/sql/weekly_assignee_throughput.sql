-- Issues resolved per assignee and week, against the week before.
WITH weeks AS (
    SELECT assignee, date_trunc('week', resolved)::DATE AS week_start,
           count(*) AS resolved_issues,
           count(*) FILTER (priority IN (1, 2)) AS high_priority_issues,
           median(resolved::DATE - created::DATE) AS median_days_to_resolve
    FROM tracker_issues
    WHERE _deleted IS NOT TRUE AND assignee IS NOT NULL AND resolved IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, ifnull(earlier.resolved_issues, 0) AS prev_week_resolved,
       this.resolved_issues - prev_week_resolved AS resolved_delta
FROM weeks this
LEFT JOIN weeks earlier
    ON earlier.assignee = this.assignee AND earlier.week_start = this.week_start - 7
