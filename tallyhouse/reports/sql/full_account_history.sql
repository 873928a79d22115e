-- Periods of validity over the archive, the stored accounts and their feed.
WITH versions AS (
    SELECT *, is_deleted IS NOT TRUE AND _deleted IS NOT TRUE AS live
    FROM (SELECT 3 AS rank, * FROM account_changes
          UNION ALL BY NAME SELECT 2 AS rank, * FROM crm_accounts
          UNION ALL BY NAME SELECT 1 AS rank, * FROM account_versions)
    QUALIFY row_number() OVER (
        PARTITION BY id, _synced ORDER BY rank DESC, _seq DESC, version_id DESC) = 1
)
SELECT id AS account_id, owner_id, _synced AS valid_from,
       lead(_synced) OVER (PARTITION BY id ORDER BY _synced) AS valid_to
FROM (FROM versions
      QUALIFY (live, type, owner_id, industry) IS DISTINCT FROM
              lag((live, type, owner_id, industry)) OVER (PARTITION BY id ORDER BY _synced))
QUALIFY live
