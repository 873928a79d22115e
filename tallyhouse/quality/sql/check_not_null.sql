-- The row of the product mart that has no product.
-- uses: product_feedback
SELECT * FROM product_feedback WHERE product_id IS NULL
