-- The newest version of every account.
-- uses: account_timeline
SELECT * EXCLUDE (_seq, _landed)
FROM account_timeline
QUALIFY _synced = max(_synced) OVER (PARTITION BY id)
