-- Feedback measures per state, at the `grain` of customer, product or month.
-- Means are rounded in integers. Shares are rounded from the double's shortest decimal form.
-- uses: feedback_states
SELECT state, customer_id, product_id, strftime(feedback_date, '%Y-%m') AS fiscal_month,
       CASE WHEN grouping(customer_id) = 0 THEN 'customer'
            WHEN grouping(product_id) = 0 THEN 'product' ELSE 'month' END AS grain,
       count(*) AS reviews, histogram(rating) AS stars,
       count(*) FILTER (rating > 3) AS positive, count(*) FILTER (rating = 3) AS neutral,
       count(*) FILTER (rating < 3) AS negative, count(comment) AS commented,
       count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
       min(feedback_date) AS first_day, max(feedback_date) AS last_day,
       (200 * sum(rating) + sign(sum(rating)) * count(rating))
           // (2 * nullif(count(rating), 0)) / 100 AS avg_rating,
       (positive / reviews * 100)::TEXT::DECIMAL(9, 1)::DOUBLE AS positive_pct,
       (negative / reviews * 100)::TEXT::DECIMAL(9, 1)::DOUBLE AS negative_pct,
       (commented / reviews * 100)::TEXT::DECIMAL(9, 1)::DOUBLE AS comment_rate_pct,
       ((positive - negative) / reviews * 100)::TEXT::DECIMAL(9, 1)::DOUBLE AS nps_proxy
FROM feedback_states
GROUP BY state, GROUPING SETS (customer_id, product_id, fiscal_month)
