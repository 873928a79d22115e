-- The customer mart 'before' the feeds, on 1 March 2024, and 'after' them, on 1 April.
-- uses: merge_account_changes, rating_measures, user_session_states
SELECT a.state, id AS account_id, name AS account_name, type AS account_type, industry,
       billing_country, billing_city, billing_state, annual_revenue, number_of_employees,
       CAST(NULL AS TEXT) AS customer_priority, CAST(NULL AS TEXT) AS sla_tier,
       CAST(NULL AS TEXT) AS crm_rating, account_source, false AS is_active,
       run_date - created_date::DATE AS account_age_days, created_date AS account_created_at,
       last_activity_date::TIMESTAMP AS last_activity_date,
       ifnull(reviews, 0) AS total_feedback_count, avg_rating,
       ifnull(positive, 0) AS positive_feedback_count,
       ifnull(negative, 0) AS negative_feedback_count,
       ifnull(positive_pct, 0) AS positive_feedback_pct, nps_proxy,
       ifnull(products, 0) AS distinct_products_rated,
       first_day AS first_feedback_date, last_day AS last_feedback_date,
       ifnull(s.active_session_count, 0) AS active_session_count,
       s.has_multiple_sessions IS TRUE AS has_multiple_sessions,
       round(10 * least(ifnull(avg_rating, 0), 5)::DECIMAL(14, 2)
             + 0.3 * positive_feedback_pct::DECIMAL(4, 1)
             + 2 * least(ifnull(s.active_session_count, 0), 10), 1)::DOUBLE
           AS customer_health_score,
       CASE WHEN customer_health_score < 50 THEN 'Critical'
            WHEN customer_health_score < 75 THEN 'At Risk' ELSE 'Healthy' END AS health_tier
FROM (SELECT 'before' AS state, DATE '2024-03-01' AS run_date, * FROM crm_accounts
      UNION ALL BY NAME
      SELECT 'after' AS state, DATE '2024-04-01' AS run_date, * FROM merge_account_changes) a
LEFT JOIN rating_measures f ON f.state = a.state AND f.customer_id = a.id
LEFT JOIN user_session_states s ON s.state = a.state AND s.user_id = a.id
WHERE is_deleted IS NOT TRUE AND _deleted IS NOT TRUE
