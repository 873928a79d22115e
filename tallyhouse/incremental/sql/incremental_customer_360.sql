-- The customer mart on 1 April 2024, once its three feeds are taken in.
-- uses: customer_states
SELECT * EXCLUDE (state) FROM customer_states WHERE state = 'after'
