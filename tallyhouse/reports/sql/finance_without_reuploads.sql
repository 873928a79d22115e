-- Monthly totals of each line's latest copy, and the revenue of its other copies.
-- uses: line_states
SELECT strftime(day, '%Y-%m') AS fiscal_month,
       count(*) FILTER (kept) AS kept_lines, count(*) FILTER (NOT kept) AS superseded_lines,
       ifnull(sum(revenue) FILTER (kept), 0) AS monthly_revenue,
       ifnull(sum(expenses) FILTER (kept), 0) AS monthly_expenses,
       monthly_revenue - monthly_expenses AS monthly_profit,
       ifnull(sum(revenue) FILTER (NOT kept), 0) AS superseded_revenue
FROM (SELECT *, id IS NULL OR row_number() OVER (
                    PARTITION BY id ORDER BY _synced DESC, _file DESC, _line DESC) = 1 AS kept
      FROM line_states
      WHERE state = 'before' AND _deleted IS NOT TRUE AND revenue IS NOT NULL)
GROUP BY fiscal_month
