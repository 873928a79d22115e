-- What the uploads do to each finance file.
-- uses: line_states
SELECT _file AS source_file,
       CASE WHEN _file NOT IN (SELECT _file FROM finance_uploads) THEN 'kept'
            WHEN _file NOT IN (SELECT _file FROM financial_lines) THEN 'added'
            ELSE 'replaced' END AS action,
       count(*) FILTER (state = 'before') AS lines_before,
       count(*) FILTER (state = 'after') AS lines_after,
       ifnull(sum(revenue) FILTER (state = 'after'), 0) AS total_revenue,
       ifnull(sum(expenses) FILTER (state = 'after'), 0) AS total_expenses
FROM (SELECT _file FROM financial_lines UNION SELECT _file FROM finance_uploads)
LEFT JOIN (FROM line_states WHERE _deleted IS NOT TRUE) USING (_file)
GROUP BY _file
