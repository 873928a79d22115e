-- Staged feedback once its feed is taken in.
-- uses: feedback_states
SELECT * EXCLUDE (state) FROM feedback_states WHERE state = 'after'
