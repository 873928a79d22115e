-- The latest load of each raw table, and its age on 1 March 2024.
SELECT source, max_loaded_at,
       floor(date_diff('microsecond', max_loaded_at, TIMESTAMP '2024-03-01') / 1e6)::BIGINT
           AS age_seconds
FROM (SELECT 'crm_accounts' AS source, max(_synced) AS max_loaded_at FROM crm_accounts
      UNION ALL SELECT 'user_feedback', max(_synced) FROM user_feedback
      UNION ALL SELECT 'login_sessions', max(_synced) FROM login_sessions
      UNION ALL SELECT 'tracker_issues', max(_synced) FROM tracker_issues
      UNION ALL SELECT 'financial_lines', max(_synced) FROM financial_lines)
