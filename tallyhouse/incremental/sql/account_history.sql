-- Periods in which an account was live with the same type, owner and industry.
-- uses: account_timeline
SELECT id AS account_id, _synced AS valid_from,
       lead(_synced) OVER (PARTITION BY id ORDER BY _synced) AS valid_to,
       type AS account_type, owner_id, industry, valid_to IS NULL AS is_current
FROM (SELECT *, is_deleted IS NOT TRUE AND _deleted IS NOT TRUE AS live
      FROM account_timeline
      QUALIFY (live, type, owner_id, industry) IS DISTINCT FROM
              lag((live, type, owner_id, industry)) OVER (PARTITION BY id ORDER BY _synced))
QUALIFY live
