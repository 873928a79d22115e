-- Changed accounts on 1 April 2024, scored on unchanged feedback and sessions.
-- uses: merge_account_changes, customer_feedback_summary, user_session_summary
SELECT id AS account_id, type AS account_type, industry,
       DATE '2024-04-01' - created_date::DATE AS account_age_days,
       ifnull(f.total_feedback_count, 0) AS total_feedback_count,
       ifnull(s.active_session_count, 0) AS active_session_count,
       round(10 * least(ifnull(avg_rating, 0), 5)::DECIMAL(14, 2)
             + 0.3 * ifnull(positive_feedback_pct, 0)::DECIMAL(4, 1)
             + 2 * least(ifnull(s.active_session_count, 0), 10), 1)::DOUBLE
           AS customer_health_score,
       CASE WHEN customer_health_score < 50 THEN 'Critical'
            WHEN customer_health_score < 75 THEN 'At Risk' ELSE 'Healthy' END AS health_tier
FROM merge_account_changes
LEFT JOIN customer_feedback_summary f ON customer_id = id
LEFT JOIN user_session_summary s ON user_id = id
WHERE is_deleted IS NOT TRUE AND _deleted IS NOT TRUE
