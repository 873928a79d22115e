-- The customer mart on 1 March 2024.
-- uses: customer_states
SELECT * EXCLUDE (state) FROM customer_states WHERE state = 'before'
