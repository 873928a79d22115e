-- The marts after a build, after the product mart takes in the feed, and after a rebuild with it.
-- uses: full_build, product_states, rating_measures, feedback_states
WITH changed(table_name, new_count, new_total) AS (
    SELECT 'product_feedback', count(*), ifnull(sum(avg_rating), 0)
    FROM product_states WHERE state = 'after'
    UNION ALL
    SELECT 'customer_360', count(*), ifnull(sum(round(
               10 * least(ifnull(f.avg_rating, 0), 5)::DECIMAL(14, 2)
               + 0.3 * ifnull(positive_pct, 0)::DECIMAL(4, 1)
               + 2 * least(active_session_count, 10), 1)), 0)::DOUBLE
    FROM customer_360 LEFT JOIN rating_measures f ON state = 'after' AND customer_id = account_id
    UNION ALL
    SELECT 'revenue_vs_sentiment', count(DISTINCT date_trunc('month', day)), NULL
    FROM (SELECT feedback_date AS day FROM feedback_states WHERE state = 'after'
          UNION SELECT report_date FROM financial_overview)
), stages AS (
    SELECT *, stage = 'rebuilt' OR stage = 'refreshed' AND table_name = 'product_feedback' AS redone
    FROM (SELECT unnest(['built', 'refreshed', 'rebuilt']) AS stage, *
          FROM full_build WHERE layer = 'marts')
)
SELECT *, row_count AS folder_row_count, control_total AS folder_control_total
FROM (SELECT stage, table_name, ifnull(if(redone, new_count, NULL), row_count) AS row_count,
             ifnull(if(redone, new_total, NULL), control_total) AS control_total
      FROM stages LEFT JOIN changed USING (table_name))
