-- Customer ids that equal exactly one live account's, but only if case and spaces are ignored.
-- uses: clean_accounts, clean_feedback
SELECT customer_id, min(account_id) AS account_id, count(*) AS feedback_rows
FROM clean_feedback
JOIN clean_accounts ON lower(trim(account_id, ' ')) = nullif(lower(trim(customer_id, ' ')), '')
WHERE customer_id NOT IN (SELECT id FROM crm_accounts)
GROUP BY customer_id
HAVING count(DISTINCT account_id) = 1
