-- How well each documented key identifies the live rows of its table.
SELECT source, key_name, ifnull(sum(n), 0)::BIGINT AS total_rows,
       ifnull(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       count(value) FILTER (n > 1) AS repeated_values,
       total_rows - null_rows - count(value) AS surplus_rows,
       null_rows + repeated_values = 0 AS passed
FROM (VALUES (1, 'crm_accounts', 'id'), (2, 'user_feedback', '_row'),
             (3, 'user_feedback', 'feedback_id'), (4, 'login_sessions', '_id'),
             (5, 'tracker_issues', 'id'), (6, 'tracker_issues', 'key'),
             (7, 'financial_lines', '_file,_line'), (8, 'financial_lines', 'id'))
     AS keys(number, source, key_name)
LEFT JOIN (SELECT number, value, count(*) AS n
           FROM (SELECT 1 AS number, id AS value, _deleted FROM crm_accounts
                 UNION ALL SELECT 2, _row::TEXT, _deleted FROM user_feedback
                 UNION ALL SELECT 3, feedback_id, _deleted FROM user_feedback
                 UNION ALL SELECT 4, _id, _deleted FROM login_sessions
                 UNION ALL SELECT 5, id::TEXT, _deleted FROM tracker_issues
                 UNION ALL SELECT 6, key, _deleted FROM tracker_issues
                 UNION ALL SELECT 7, _line || ' ' || _file, _deleted FROM financial_lines
                 UNION ALL SELECT 8, id, _deleted FROM financial_lines)
           WHERE _deleted IS NOT TRUE
           GROUP BY ALL) USING (number)
GROUP BY source, key_name
