-- Live finance lines that have a revenue, with profit and margin.
-- uses: line_states
SELECT format('{}::{}', _file, _line) AS report_line_id, _file AS source_file, day AS report_date,
       strftime(day, '%Y-%m') AS fiscal_month, revenue, spent AS expenses,
       (revenue::DECIMAL(19, 2) - spent)::DECIMAL(19, 2) AS profit,
       (profit::DOUBLE / nullif(revenue, 0)::DOUBLE * 100)::TEXT::DECIMAL(38, 2)::DOUBLE
           AS profit_margin_pct,
       revenue > spent AS is_profitable, _synced AS synced_at
FROM (SELECT *, coalesce(expenses, 0) AS spent FROM line_states)
WHERE state = 'before' AND _deleted IS NOT TRUE AND revenue IS NOT NULL
