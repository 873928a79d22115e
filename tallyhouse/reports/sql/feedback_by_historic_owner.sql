-- Each live rating with its account's period at the midnight that ended its day.
-- uses: full_account_history
SELECT _row AS feedback_row_id, customer_id, feedback_date, rating, past.owner_id, past.valid_from,
       present.owner_id AS current_owner_id,
       CASE WHEN known.id IS NULL THEN 'unknown_account' WHEN feedback_date IS NULL THEN 'undated'
            WHEN past.valid_from IS NULL THEN 'no_period' WHEN past.owner_id IS NULL THEN 'no_owner'
            ELSE 'attributed' END AS outcome
FROM user_feedback
LEFT JOIN (SELECT id FROM crm_accounts UNION SELECT id FROM account_changes
           UNION SELECT id FROM account_versions) known ON known.id = customer_id
LEFT JOIN full_account_history past
       ON past.account_id = customer_id AND past.valid_from < feedback_date + INTERVAL 1 DAY
      AND ifnull(past.valid_to, 'infinity') >= feedback_date + INTERVAL 1 DAY
LEFT JOIN (FROM full_account_history WHERE valid_to IS NULL) present
       ON present.account_id = customer_id
WHERE _deleted IS NOT TRUE
