-- Live issues as of 1 March 2024. A hundredth of an hour is 36 seconds.
SELECT id AS issue_id, key AS issue_key, parent_id AS parent_issue_id,
       COLUMNS('^(project|issue_type|status|status_category|priority)$') AS '\1_id',
       coalesce(MAP {1: 'Highest', 2: 'High', 3: 'Medium', 4: 'Low', 5: 'Lowest'}[priority],
                'Unknown') AS priority_label,
       assignee, reporter, creator, summary, description, environment,
       COLUMNS('^(created|updated|resolved)$') AS '\1_at',
       due_date, status_category_changed AS status_category_changed_at,
       resolved IS NOT NULL AS is_resolved,
       coalesce(resolved::DATE, DATE '2024-03-01') - created::DATE AS days_to_resolve,
       coalesce((time_spent::HUGEINT + 18 * sign(time_spent)) // 36, 0) / 100 AS time_spent_hours,
       coalesce((original_estimate::HUGEINT + 18 * sign(original_estimate)) // 36, 0) / 100
           AS original_estimate_hours,
       coalesce((remaining_estimate::HUGEINT + 18 * sign(remaining_estimate)) // 36, 0) / 100
           AS remaining_estimate_hours,
       _synced AS synced_at
FROM tracker_issues
WHERE _deleted IS NOT TRUE
