-- Live feedback with its sentiment and a tidied comment.
-- uses: feedback_states
SELECT * EXCLUDE (state) FROM feedback_states WHERE state = 'before'
