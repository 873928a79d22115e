-- Each product's rating per month, and over that month and the two before.
WITH months AS (
    SELECT product_id, date_trunc('month', feedback_date) AS month, count(*) AS total_reviews,
           sum(rating) AS total, nullif(count(rating), 0) AS n,
           (200 * total + sign(total) * n) // (2 * n) AS hundredths
    FROM user_feedback
    WHERE _deleted IS NOT TRUE AND product_id IS NOT NULL AND feedback_date IS NOT NULL
    GROUP BY product_id, month
)
SELECT product_id, strftime(month, '%Y-%m') AS fiscal_month, total_reviews,
       hundredths / 100 AS avg_rating,
       (200 * sum(total) OVER recent + sign(sum(total) OVER recent) * sum(n) OVER recent)
           // (2 * sum(n) OVER recent) / 100 AS trailing_avg_rating,
       CASE WHEN hundredths >= 400 THEN 'Loved' WHEN hundredths >= 300 THEN 'Mixed'
            ELSE 'Struggling' END AS product_sentiment,
       strftime(lag(month) OVER in_order, '%Y-%m') AS prev_month,
       (hundredths - lag(hundredths) OVER in_order) / 100 AS rating_delta
FROM months
WINDOW in_order AS (PARTITION BY product_id ORDER BY month),
       recent AS (PARTITION BY product_id ORDER BY month RANGE INTERVAL 2 MONTH PRECEDING)
