-- The customer mart per ultimate parent.
-- uses: account_family_roots, customer_360
SELECT root_account_id, root.name AS root_account_name, count(*) AS accounts,
       count(*) FILTER (health_tier = 'Critical') AS critical_accounts,
       sum(total_feedback_count)::BIGINT AS total_feedback_count,
       sum(active_session_count)::BIGINT AS active_session_count,
       min(customer_health_score) AS min_health_score,
       avg(customer_health_score) AS avg_health_score, max(depth) AS max_depth
FROM account_family_roots
JOIN customer_360 USING (account_id)
JOIN crm_accounts root ON root.id = root_account_id
GROUP BY root_account_id, root.name
