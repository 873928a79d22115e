-- The financial overview 'before' and 'after' the uploads.
-- uses: line_states
SELECT state, day AS report_date, strftime(day, '%Y-%m') AS fiscal_month, _file AS source_file,
       earned AS total_revenue, earned - kept AS total_expenses, kept AS total_profit,
       (kept::DOUBLE / nullif(earned, 0)::DOUBLE * 100)::TEXT::DECIMAL(38, 2)::DOUBLE
           AS profit_margin_pct,
       line_count, best_line > 0 AS any_profitable_lines,
       lag(earned) OVER by_row AS prev_period_revenue, lag(kept) OVER by_row AS prev_period_profit,
       earned - prev_period_revenue AS revenue_delta,
       (revenue_delta::DOUBLE / nullif(prev_period_revenue, 0)::DOUBLE * 100)
           ::TEXT::DECIMAL(38, 2)::DOUBLE AS revenue_growth_pct,
       kept - prev_period_profit AS profit_delta,
       sum(earned) OVER by_day AS cumulative_revenue, sum(kept) OVER by_day AS cumulative_profit
FROM (SELECT state, day, _file, sum(revenue) AS earned, count(*) AS line_count,
             sum(revenue::DECIMAL(19, 2) - ifnull(expenses, 0)) AS kept,
             max(revenue::DECIMAL(19, 2) - ifnull(expenses, 0)) AS best_line
      FROM line_states
      WHERE _deleted IS NOT TRUE AND revenue IS NOT NULL
      GROUP BY ALL)
WINDOW by_row AS (PARTITION BY state ORDER BY day NULLS LAST, _file),
       by_day AS (PARTITION BY state ORDER BY day NULLS LAST)
