-- Numbers of open issues that several assignees share.
-- uses: engineering_health
SELECT open_issues AS value, count(*) AS n_records
FROM engineering_health
GROUP BY open_issues
HAVING count(*) > 1
