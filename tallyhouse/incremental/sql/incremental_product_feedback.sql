-- The product mart once the feedback feed is taken in.
-- uses: product_states
SELECT * EXCLUDE (state) FROM product_states WHERE state = 'after'
