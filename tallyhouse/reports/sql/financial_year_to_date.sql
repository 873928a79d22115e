-- Daily finance totals, and those of the year so far.
-- uses: clean_financials
SELECT report_date, year(report_date)::INTEGER AS fiscal_year,
       sum(revenue) AS total_revenue, sum(profit) AS total_profit,
       sum(sum(revenue)) OVER so_far AS ytd_revenue, sum(sum(profit)) OVER so_far AS ytd_profit,
       (ytd_profit::DOUBLE / nullif(ytd_revenue, 0)::DOUBLE * 100)::TEXT::DECIMAL(38, 2)::DOUBLE
           AS ytd_margin_pct
FROM clean_financials
WHERE report_date IS NOT NULL
GROUP BY report_date
WINDOW so_far AS (PARTITION BY year(report_date) ORDER BY report_date)
