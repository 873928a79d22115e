-- Stored and delivered versions of accounts, one per account and sync time.
SELECT *
FROM (FROM account_changes UNION ALL BY NAME FROM crm_accounts)
QUALIFY row_number() OVER (PARTITION BY id, _synced ORDER BY _seq DESC NULLS LAST) = 1
