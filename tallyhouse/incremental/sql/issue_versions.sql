-- Stored and delivered versions of issues, one per issue and sync time.
SELECT *, _synced = max(_synced) OVER (PARTITION BY id) AS winner
FROM (FROM issue_changes UNION ALL BY NAME FROM tracker_issues)
QUALIFY row_number() OVER (PARTITION BY id, _synced ORDER BY _seq DESC NULLS LAST) = 1
