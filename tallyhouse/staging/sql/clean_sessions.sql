-- Live sessions without their tokens.
SELECT _id AS session_id, user_id, '[REDACTED]' AS jwt_masked, true AS is_active,
       _synced AS synced_at
FROM login_sessions
WHERE _deleted IS NOT TRUE
