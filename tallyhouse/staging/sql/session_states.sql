-- Live sessions in two states: 'before' and 'after' their feed is taken in.
SELECT state, user_id, _synced
FROM (SELECT 'before' AS state, * FROM login_sessions
      UNION ALL BY NAME
      SELECT 'after' AS state, *
      FROM (FROM login_sessions UNION ALL BY NAME FROM session_changes)
      QUALIFY row_number() OVER (PARTITION BY _id ORDER BY _synced DESC, _seq DESC NULLS LAST) = 1)
WHERE _deleted IS NOT TRUE
