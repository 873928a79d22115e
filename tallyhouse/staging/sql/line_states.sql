-- Raw finance lines in two states, 'before' and 'after' the uploads, with their parsed `day`.
-- uses: load_finance_files
SELECT *, CASE WHEN regexp_full_match(report_date, ' *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *')
                AND NOT starts_with(trim(report_date), '0000')
               THEN try_strptime(trim(report_date), '%Y-%m-%d')::DATE END AS day
FROM (SELECT 'before' AS state, * FROM financial_lines
      UNION ALL BY NAME
      SELECT 'after' AS state, * FROM financial_lines
      WHERE _file NOT IN (SELECT _file FROM finance_uploads)
      UNION ALL BY NAME
      SELECT 'after' AS state, source_file AS _file, report_date, revenue, expenses
      FROM load_finance_files WHERE status = 'ok')
