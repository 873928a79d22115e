-- Raw finance amounts per file and outcome.
-- uses: line_states
SELECT _file AS source_file,
       CASE WHEN _deleted THEN 'deleted' WHEN revenue IS NULL THEN 'no_revenue'
            WHEN day IS NULL THEN 'undated' ELSE 'reported' END AS outcome,
       count(*) AS line_count,
       sum(ifnull(revenue, 0)) AS total_revenue, sum(ifnull(expenses, 0)) AS total_expenses
FROM line_states
WHERE state = 'before'
GROUP BY ALL
