-- Finance per reporting date and file.
-- uses: overview_states
SELECT * EXCLUDE (state) FROM overview_states WHERE state = 'before'
