-- Each project's backlog on every day up to 29 February 2024.
WITH spans AS (
    SELECT project, created::DATE AS opens,
           CASE WHEN resolved IS NOT NULL THEN greatest(resolved::DATE, opens) END AS closes
    FROM tracker_issues
    WHERE _deleted IS NOT TRUE AND created < TIMESTAMP '2024-03-01'
), days AS (
    SELECT project, unnest(range(min(opens), DATE '2024-03-01', INTERVAL 1 DAY))::DATE AS day
    FROM spans GROUP BY project
)
SELECT days.project AS project_id, day AS backlog_date,
       count(*) FILTER (opens = day) AS opened_issues,
       count(*) FILTER (closes = day) AS closed_issues,
       count(*) FILTER (closes IS NULL OR closes > day) AS open_issues
FROM days
JOIN spans ON spans.project IS NOT DISTINCT FROM days.project AND opens <= day
GROUP BY days.project, day
