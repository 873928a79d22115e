-- Row counts after the feedback and finance tables are rebuilt from changed feedback.
-- uses: full_build, feedback_states
SELECT table_name,
       table_name IN ('clean_feedback', 'financial_overview', 'revenue_vs_sentiment') AS rebuilt,
       CASE table_name
           WHEN 'clean_feedback' THEN (SELECT count(*) FROM feedback_states WHERE state = 'after')
           WHEN 'revenue_vs_sentiment' THEN (
               SELECT count(DISTINCT date_trunc('month', day))
               FROM (SELECT feedback_date AS day FROM feedback_states WHERE state = 'after'
                     UNION SELECT report_date FROM financial_overview))
           ELSE row_count END AS row_count
FROM full_build
