-- The outcome of each declared check on the marts.
-- uses: product_feedback, engineering_health
SELECT table_name, column_name, unnest(['unique', 'not_null']) AS check_name,
       unnest([repeated, missing]) AS failures, failures = 0 AS passed
FROM (SELECT table_name, column_name, count(value) FILTER (n > 1) AS repeated,
             ifnull(sum(n) FILTER (value IS NULL), 0)::BIGINT AS missing
      FROM (VALUES ('product_feedback', 'product_id'), ('engineering_health', 'open_issues'),
                   ('engineering_health', 'assignee')) AS checked(table_name, column_name)
      LEFT JOIN (SELECT column_name, value, count(*) AS n
                 FROM (SELECT 'product_id' AS column_name, product_id AS value FROM product_feedback
                       UNION ALL SELECT 'open_issues', open_issues::TEXT FROM engineering_health
                       UNION ALL SELECT 'assignee', assignee FROM engineering_health)
                 GROUP BY ALL) USING (column_name)
      GROUP BY table_name, column_name)
