-- What changed between consecutive live versions of each issue in the feed.
-- uses: issue_versions
SELECT id AS issue_id, count(place) AS versions,
       count(*) FILTER (place > 1 AND resolved IS NOT NULL AND was_resolved IS NULL) AS resolutions,
       count(*) FILTER (place > 1 AND resolved IS NULL AND was_resolved IS NOT NULL) AS reopenings,
       count(*) FILTER (place > 1 AND assignee IS DISTINCT FROM was_with) AS reassignments
FROM (SELECT DISTINCT id FROM issue_changes)
LEFT JOIN (SELECT id, resolved, assignee, row_number() OVER timeline AS place,
                  lag(resolved) OVER timeline AS was_resolved,
                  lag(assignee) OVER timeline AS was_with
           FROM issue_versions
           WHERE _deleted IS NOT TRUE
           WINDOW timeline AS (PARTITION BY id ORDER BY _synced)) USING (id)
GROUP BY id
