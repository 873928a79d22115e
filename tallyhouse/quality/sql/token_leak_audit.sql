-- Live texts that hold the token of a session.
SELECT DISTINCT source, record_id, s._id AS session_id, s._deleted IS NOT TRUE AS session_live
FROM (SELECT source, record_id, unnest(regexp_extract_all(text, '[A-Za-z0-9_.-]+')) AS run
      FROM (SELECT 'user_feedback' AS source, _row AS record_id, comment AS text, _deleted
            FROM user_feedback
            UNION ALL SELECT 'tracker_issues', id, summary, _deleted FROM tracker_issues
            UNION ALL SELECT 'tracker_issues', id, description, _deleted FROM tracker_issues)
      WHERE _deleted IS NOT TRUE)
JOIN login_sessions s ON s.jwt = trim(run, '.') AND s.jwt <> ''
