-- The financial overview once the uploads have replaced their files.
-- uses: overview_states
SELECT * EXCLUDE (state) FROM overview_states WHERE state = 'after'
