-- The last synced row of each submission.
SELECT _row AS feedback_row_id, feedback_id, customer_id, product_id, rating, feedback_date,
       count(*) OVER submission AS copies,
       count(DISTINCT rating) OVER submission > 1 AS ratings_differ
FROM user_feedback
WHERE _deleted IS NOT TRUE
WINDOW submission AS (PARTITION BY feedback_id, CASE WHEN feedback_id IS NULL THEN _row END)
QUALIFY row_number() OVER (submission ORDER BY _synced DESC, _row DESC) = 1
