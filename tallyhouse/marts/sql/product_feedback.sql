-- The product mart.
-- uses: product_states
SELECT * EXCLUDE (state) FROM product_states WHERE state = 'before'
