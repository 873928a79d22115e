-- When each live session began, and its age on 1 March 2024.
-- uses: timed_sessions
SELECT _id AS session_id, user_id, signed_in_at AS session_created_at,
       date_diff('second', signed_in_at, TIMESTAMP '2024-03-01') AS age_seconds
FROM timed_sessions
WHERE _deleted IS NOT TRUE
