-- What the feed does to each issue that it mentions.
-- uses: issue_versions
SELECT id AS issue_id,
       CASE WHEN _seq IS NULL THEN 'ignored' WHEN _deleted THEN 'deleted'
            WHEN id NOT IN (SELECT id FROM tracker_issues) THEN 'inserted'
            ELSE 'updated' END AS action,
       deliveries, assignee, priority AS priority_id, resolved AS resolved_at, _synced AS synced_at
FROM issue_versions
JOIN (SELECT id, count(DISTINCT _seq) AS deliveries FROM issue_changes GROUP BY id) USING (id)
WHERE winner
