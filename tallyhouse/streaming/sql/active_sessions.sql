-- Live sessions per user once their feed is taken in.
-- uses: user_session_states
SELECT * EXCLUDE (state) FROM user_session_states WHERE state = 'after'
