-- The customer mart per health tier.
-- uses: customer_360
SELECT health_tier, count(*) AS accounts, sum(total_feedback_count)::BIGINT AS feedback_count,
       sum(active_session_count)::BIGINT AS session_count,
       min(customer_health_score) AS min_score, max(customer_health_score) AS max_score
FROM customer_360
GROUP BY health_tier
