-- The row count and control total of each stored table.
-- uses: clean_accounts, clean_feedback, clean_sessions, clean_issues, clean_financials
-- uses: customer_360, product_feedback, revenue_vs_sentiment, engineering_health
SELECT table_name, layer, row_count,
       CASE WHEN layer = 'marts' THEN ifnull(total, 0) END AS control_total
FROM (SELECT 'clean_accounts', 'staging', count(*), NULL::DOUBLE FROM clean_accounts
      UNION ALL SELECT 'clean_feedback', 'staging', count(*), NULL FROM clean_feedback
      UNION ALL SELECT 'clean_sessions', 'staging', count(*), NULL FROM clean_sessions
      UNION ALL SELECT 'clean_issues', 'staging', count(*), NULL FROM clean_issues
      UNION ALL SELECT 'clean_financials', 'staging', count(*), NULL FROM clean_financials
      UNION ALL SELECT 'customer_360', 'marts', count(*), sum(customer_health_score)
                FROM customer_360
      UNION ALL SELECT 'product_feedback', 'marts', count(*), sum(avg_rating) FROM product_feedback
      UNION ALL SELECT 'financial_overview', 'marts', count(*), sum(total_profit)
                FROM financial_overview
      UNION ALL SELECT 'revenue_vs_sentiment', 'marts', count(*), sum(monthly_revenue)
                FROM revenue_vs_sentiment
      UNION ALL SELECT 'engineering_health', 'marts', count(*), sum(resolution_rate_pct)
                FROM engineering_health) AS tables(table_name, layer, row_count, total)
