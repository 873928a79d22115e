-- The lines of each file's newest upload, with their status.
WITH numbered AS (
    SELECT _file, generate_subscripts(lines, 1) AS line_number,
           regexp_replace(unnest(lines), '\r$', '') AS line
    FROM (SELECT _file, string_split(content, chr(10)) AS lines FROM finance_uploads
          QUALIFY row_number() OVER (PARTITION BY _file ORDER BY _synced DESC, _seq DESC) = 1)
), judged AS (
    SELECT _file, line_number,
           [nullif(trim(field, ' '), '') FOR field IN string_split(line, ',')] AS fields,
           CASE WHEN len(fields) <> 4 THEN 'wrong_field_count'
                WHEN NOT regexp_full_match(fields[3], '-?[0-9]{1,16}(\.[0-9][0-9]?)?')
                  OR NOT regexp_full_match(fields[4], '-?[0-9]{1,16}(\.[0-9][0-9]?)?')
                THEN 'bad_amount' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN fields END AS good
    FROM numbered
    WHERE line_number > 1 AND line <> ''
)
SELECT _file AS source_file, line_number, good[1] AS line_id, good[2] AS report_date,
       good[3]::DECIMAL(18, 2) AS revenue, good[4]::DECIMAL(18, 2) AS expenses, status
FROM judged
