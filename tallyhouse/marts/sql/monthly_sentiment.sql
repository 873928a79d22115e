-- Dated feedback per month.
-- uses: rating_measures
SELECT fiscal_month, reviews AS monthly_feedback_count, avg_rating AS monthly_avg_rating,
       positive AS monthly_positive_count, negative AS monthly_negative_count,
       positive_pct AS monthly_positive_pct
FROM rating_measures
WHERE state = 'before' AND fiscal_month IS NOT NULL
