-- Totals over each issue's descendants, found by walking down until the walk comes back to it.
WITH RECURSIVE live AS (
    FROM tracker_issues WHERE _deleted IS NOT TRUE
), below AS (
    SELECT id AS issue_id, id, 0 AS steps FROM live
    UNION ALL
    SELECT issue_id, child.id, steps + 1
    FROM below JOIN live child ON child.parent_id = below.id AND child.id <> issue_id
)
SELECT issue_id, count(*) - 1 AS descendants,
       count(*) FILTER (steps > 0 AND resolved IS NULL) AS open_descendants,
       max(steps) AS max_depth,
       sum(ifnull(time_spent, 0))::DECIMAL(38, 0) AS time_spent_seconds,
       sum(ifnull(remaining_estimate, 0))::DECIMAL(38, 0) AS remaining_seconds
FROM below JOIN live USING (id)
GROUP BY issue_id
HAVING descendants > 0
