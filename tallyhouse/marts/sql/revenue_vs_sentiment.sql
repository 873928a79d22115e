-- Finance beside sentiment, per month.
-- uses: financial_overview, monthly_sentiment
SELECT *, CASE (monthly_profit > 0, monthly_avg_rating >= 4, monthly_avg_rating < 3)
              WHEN (true, true, false) THEN 'Growing & Loved'
              WHEN (true, false, true) THEN 'Growing but Struggling'
              WHEN (false, true, false) THEN 'Loved but Unprofitable'
              ELSE 'Needs Focus' END AS month_signal
FROM (SELECT fiscal_month, sum(COLUMNS('^total_(.*)')) AS 'monthly_\1',
             avg(profit_margin_pct) AS avg_profit_margin_pct
      FROM financial_overview WHERE report_date IS NOT NULL GROUP BY fiscal_month)
FULL JOIN monthly_sentiment USING (fiscal_month)
