-- Live sessions per state and user.
-- uses: session_states
SELECT state, user_id, count(*) AS active_session_count,
       active_session_count >= 2 AS has_multiple_sessions,
       min(_synced) AS first_seen_at, max(_synced) AS last_seen_at
FROM session_states
GROUP BY state, user_id
