-- Referenced ids that belong to no live account or issue.
-- uses: clean_accounts, clean_issues
SELECT relation, id AS orphan_id, count(*) AS child_rows,
       CASE WHEN id IN (SELECT id FROM crm_accounts) THEN 'deleted' ELSE 'missing' END AS reason
FROM (SELECT 'crm_accounts.parent_id' AS relation, parent_account_id AS id FROM clean_accounts
      UNION ALL SELECT 'user_feedback.customer_id', customer_id FROM user_feedback
                WHERE _deleted IS NOT TRUE
      UNION ALL SELECT 'login_sessions.user_id', user_id FROM login_sessions
                WHERE _deleted IS NOT TRUE)
WHERE id IS NOT NULL AND id NOT IN (SELECT account_id FROM clean_accounts)
GROUP BY relation, id
UNION ALL
SELECT 'tracker_issues.parent_id', parent_issue_id::TEXT, count(*),
       CASE WHEN parent_issue_id IN (SELECT id FROM tracker_issues) THEN 'deleted'
            ELSE 'missing' END
FROM clean_issues
WHERE parent_issue_id IS NOT NULL AND parent_issue_id NOT IN (SELECT issue_id FROM clean_issues)
GROUP BY parent_issue_id
