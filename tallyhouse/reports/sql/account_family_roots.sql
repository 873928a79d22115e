-- Each live account's root, found by walking down from the roots. Loops are never reached.
-- uses: clean_accounts
WITH RECURSIVE reached AS (
    SELECT account_id, account_id AS root_account_id, 0 AS depth
    FROM clean_accounts
    WHERE (parent_account_id IN (SELECT account_id FROM clean_accounts)) IS NOT TRUE
    UNION ALL
    SELECT child.account_id, root_account_id, depth + 1
    FROM reached JOIN clean_accounts child ON child.parent_account_id = reached.account_id
)
SELECT account_id, root_account_id, depth, depth IS NULL AS in_loop
FROM clean_accounts LEFT JOIN reached USING (account_id)
