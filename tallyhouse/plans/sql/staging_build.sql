-- What staging does with the rows of each raw table.
SELECT table_name, source, count(dropped) AS source_rows,
       count(*) FILTER (_deleted) AS tombstoned_rows,
       count(*) FILTER (_deleted IS NOT TRUE AND dropped) AS filtered_rows,
       count(*) FILTER (_deleted IS NOT TRUE AND NOT dropped) AS stored_rows
FROM (VALUES ('clean_accounts', 'crm_accounts'), ('clean_feedback', 'user_feedback'),
             ('clean_sessions', 'login_sessions'), ('clean_issues', 'tracker_issues'),
             ('clean_financials', 'financial_lines')) AS tables(table_name, source)
LEFT JOIN (SELECT 'crm_accounts', _deleted, is_deleted IS TRUE FROM crm_accounts
           UNION ALL SELECT 'user_feedback', _deleted, false FROM user_feedback
           UNION ALL SELECT 'login_sessions', _deleted, false FROM login_sessions
           UNION ALL SELECT 'tracker_issues', _deleted, false FROM tracker_issues
           UNION ALL SELECT 'financial_lines', _deleted, revenue IS NULL FROM financial_lines)
       AS raw_rows(source, _deleted, dropped) USING (source)
GROUP BY table_name, source
