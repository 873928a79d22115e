-- Each business unit's results per month, without re-uploaded copies, against its last month.
-- uses: line_states
WITH kept AS (
    FROM line_states
    WHERE state = 'before' AND _deleted IS NOT TRUE AND revenue IS NOT NULL
    QUALIFY id IS NULL
         OR row_number() OVER (PARTITION BY id ORDER BY _synced DESC, _file DESC, _line DESC) = 1
), months AS (
    SELECT split_part(_file, '/', -2) AS business_unit, date_trunc('month', day) AS month,
           sum(revenue) AS revenue, sum(ifnull(expenses, 0)) AS expenses
    FROM kept GROUP BY ALL
)
SELECT business_unit, strftime(month, '%Y-%m') AS fiscal_month, revenue, expenses,
       revenue - expenses AS profit,
       (profit::DOUBLE / nullif(revenue, 0)::DOUBLE * 100)::TEXT::DECIMAL(38, 2)::DOUBLE
           AS profit_margin_pct,
       date_diff('month', lag(month) OVER in_order, month) - 1 AS months_skipped,
       ((revenue - lag(revenue) OVER in_order)::DOUBLE
        / nullif(lag(revenue) OVER in_order, 0)::DOUBLE * 100)::TEXT::DECIMAL(38, 2)::DOUBLE
           AS revenue_growth_pct
FROM months
WINDOW in_order AS (PARTITION BY business_unit, month IS NULL ORDER BY month)
