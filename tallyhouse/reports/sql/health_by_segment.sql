-- Customer health by industry and country, with subtotals.
-- uses: customer_360
SELECT ['industry_country', 'industry', 'country', 'all'][grouping(industry, billing_country) + 1]
           AS level,
       industry, billing_country, count(*) AS accounts,
       count(*) FILTER (health_tier = 'Healthy') AS healthy_accounts,
       count(*) FILTER (health_tier = 'At Risk') AS at_risk_accounts,
       count(*) FILTER (health_tier = 'Critical') AS critical_accounts,
       count(*) FILTER (total_feedback_count = 0) AS accounts_without_feedback,
       avg(customer_health_score) AS avg_health_score
FROM customer_360
GROUP BY CUBE (industry, billing_country)
HAVING count(*) > 0
