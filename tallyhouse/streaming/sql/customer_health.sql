-- Each account's health and the measures behind it.
-- uses: customer_360
SELECT account_id, total_feedback_count, avg_rating, positive_feedback_pct, active_session_count,
       customer_health_score, health_tier
FROM customer_360
