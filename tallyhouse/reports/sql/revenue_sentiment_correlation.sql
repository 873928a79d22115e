-- Monthly revenue against the mean rating of zero to three months before.
-- uses: revenue_vs_sentiment
WITH months AS (
    SELECT (fiscal_month || '-01')::DATE AS month, monthly_avg_rating, monthly_revenue
    FROM revenue_vs_sentiment
), pairs AS (
    SELECT date_diff('month', rated.month, earned.month) AS lag_months,
           rated.monthly_avg_rating AS rating,
           earned.monthly_revenue - min(earned.monthly_revenue) OVER (PARTITION BY lag_months)
               AS revenue
    FROM months rated
    JOIN months earned ON earned.month BETWEEN rated.month AND rated.month + INTERVAL 3 MONTH
    WHERE rating IS NOT NULL AND earned.monthly_revenue IS NOT NULL
)
SELECT lags.lag_months::INTEGER AS lag_months, count(rating) AS month_pairs,
       CASE WHEN count(DISTINCT rating) > 1 AND count(DISTINCT revenue) > 1
            THEN corr(revenue, rating) END AS correlation,
       CASE WHEN count(DISTINCT rating) > 1 THEN regr_slope(revenue, rating) END
           AS revenue_per_star
FROM range(4) AS lags(lag_months)
LEFT JOIN pairs USING (lag_months)
GROUP BY lags.lag_months
