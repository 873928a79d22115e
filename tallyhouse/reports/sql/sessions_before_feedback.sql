-- Each feedback row with the customer's sign-ins up to its day.
-- uses: timed_sessions
SELECT _row AS feedback_row_id, customer_id, feedback_date, rating,
       count(*) FILTER (feedback_date - signed_in_at::DATE < 7) AS sign_ins_7d,
       max(signed_in_at) AS last_sign_in_at
FROM user_feedback f
LEFT JOIN timed_sessions ON user_id = customer_id AND signed_in_at::DATE <= feedback_date
WHERE f._deleted IS NOT TRUE AND customer_id IS NOT NULL AND feedback_date IS NOT NULL
GROUP BY _row, customer_id, feedback_date, rating
