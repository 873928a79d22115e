-- Feedback per customer.
-- uses: rating_measures
SELECT customer_id, reviews AS total_feedback_count, avg_rating,
       positive AS positive_feedback_count, neutral AS neutral_feedback_count,
       negative AS negative_feedback_count, positive_pct AS positive_feedback_pct,
       commented AS commented_feedback_count, first_day AS first_feedback_date,
       last_day AS last_feedback_date, products AS distinct_products_rated, nps_proxy
FROM rating_measures
WHERE state = 'before' AND grain = 'customer'
