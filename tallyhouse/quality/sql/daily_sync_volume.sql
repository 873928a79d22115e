-- Versions synced per source and day up to 1 April 2024, against the best four weeks before.
WITH synced(source, moment, delivery) AS (
    SELECT 'crm_accounts', _synced, NULL FROM crm_accounts
    UNION ALL SELECT 'user_feedback', _synced, NULL FROM user_feedback
    UNION ALL SELECT 'login_sessions', _synced, NULL FROM login_sessions
    UNION ALL SELECT 'tracker_issues', _synced, NULL FROM tracker_issues
    UNION ALL SELECT 'financial_lines', _synced, NULL FROM financial_lines
    UNION ALL SELECT DISTINCT 'crm_accounts', _synced, _seq FROM account_changes
    UNION ALL SELECT DISTINCT 'user_feedback', _synced, _seq FROM feedback_changes
    UNION ALL SELECT DISTINCT 'login_sessions', _synced, _seq FROM session_changes
    UNION ALL SELECT DISTINCT 'tracker_issues', _synced, _seq FROM issue_changes
    UNION ALL SELECT DISTINCT 'finance_uploads', _synced, _seq FROM finance_uploads
), days AS (
    SELECT source, unnest(generate_series(least(min(moment)::DATE, DATE '2024-04-01'),
                                          DATE '2024-04-01', INTERVAL 1 DAY))::DATE AS sync_date
    FROM unnest(['crm_accounts', 'user_feedback', 'login_sessions', 'tracker_issues',
                 'financial_lines', 'finance_uploads']) sources(source)
    LEFT JOIN synced USING (source) GROUP BY source
), counted AS (
    SELECT days.source, sync_date, count(moment) AS synced_rows,
           median(count(moment)) OVER weeks AS recent, count(*) OVER weeks AS days_before
    FROM days LEFT JOIN synced ON synced.source = days.source AND moment::DATE = sync_date
    GROUP BY days.source, sync_date
    WINDOW weeks AS (PARTITION BY days.source ORDER BY sync_date
                     ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
), levels AS (
    SELECT *, if(days_before >= 7, recent, NULL) AS sustained,
           ifnull(max(sustained) OVER (PARTITION BY source ORDER BY sync_date), recent) AS best
    FROM counted
), episodes AS (
    SELECT *, count(*) FILTER (was_in_lull AND synced_rows * 3 >= best)
                  OVER (PARTITION BY source ORDER BY sync_date) AS comebacks
    FROM (SELECT *, lag(synced_rows * 3 < best) OVER (PARTITION BY source ORDER BY sync_date)
                        AS was_in_lull
          FROM levels)
)
SELECT source, sync_date, synced_rows,
       ifnull(max(sustained) OVER (PARTITION BY source, comebacks ORDER BY sync_date), recent)
           AS usual_rows,
       CASE WHEN usual_rows IS NULL THEN if(synced_rows = 0, 'empty', 'first')
            WHEN usual_rows > synced_rows * 3
                 AND 2 * (sqrt(usual_rows + 0.375) - sqrt(synced_rows + 0.375)) >= 3 THEN 'low'
            WHEN synced_rows > best * 3
                 AND 2 * (sqrt(synced_rows + 0.375) - sqrt(best + 0.375)) >= 3 THEN 'high'
            ELSE 'usual' END AS volume
FROM episodes
