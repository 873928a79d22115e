-- Each customer's feedback up to the end of every month in which they gave some.
WITH dated AS (
    SELECT customer_id, strftime(feedback_date, '%Y-%m') AS fiscal_month, rating
    FROM user_feedback WHERE _deleted IS NOT TRUE
)
SELECT m.customer_id, m.fiscal_month,
       count(*) FILTER (d.fiscal_month = m.fiscal_month) AS month_feedback_count,
       count(*) AS total_feedback_count,
       (200 * sum(rating) + sign(sum(rating)) * count(rating))
           // (2 * nullif(count(rating), 0)) / 100 AS avg_rating,
       ((count(*) FILTER (rating > 3) - count(*) FILTER (rating < 3)) / count(*) * 100)
           ::TEXT::DECIMAL(9, 1)::DOUBLE AS nps_proxy
FROM (SELECT DISTINCT customer_id, fiscal_month FROM dated) m
JOIN dated d ON d.customer_id = m.customer_id AND d.fiscal_month <= m.fiscal_month
GROUP BY m.customer_id, m.fiscal_month
