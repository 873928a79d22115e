-- Live sessions per user.
-- uses: user_session_states
SELECT * EXCLUDE (state) FROM user_session_states WHERE state = 'before'
