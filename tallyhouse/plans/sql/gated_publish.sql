-- Whether each mart's key lets it be released into an empty target.
-- uses: full_build
SELECT table_name, key_column, ifnull(sum(n), 0)::BIGINT AS candidate_rows,
       ifnull(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
       count(key) FILTER (n > 1) AS repeated_keys, null_keys + repeated_keys = 0 AS published,
       CASE WHEN published THEN candidate_rows ELSE 0 END AS visible_rows
FROM (VALUES ('customer_360', 'account_id'), ('product_feedback', 'product_id'),
             ('financial_overview', 'report_date'), ('revenue_vs_sentiment', 'fiscal_month'),
             ('engineering_health', 'assignee')) AS marts(table_name, key_column)
LEFT JOIN (SELECT table_name, key, count(*) AS n
           FROM (SELECT 'customer_360' AS table_name, account_id AS key FROM customer_360
                 UNION ALL SELECT 'product_feedback', product_id FROM product_feedback
                 UNION ALL SELECT 'financial_overview', report_date::TEXT FROM financial_overview
                 UNION ALL SELECT 'revenue_vs_sentiment', fiscal_month FROM revenue_vs_sentiment
                 UNION ALL SELECT 'engineering_health', assignee FROM engineering_health)
           GROUP BY ALL) USING (table_name)
GROUP BY table_name, key_column
