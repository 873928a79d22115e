-- Spellings of an assignee other than the most used one.
-- uses: clean_issues
SELECT assignee, issues, first(assignee) OVER spellings AS usual_spelling,
       first(issues) OVER spellings AS usual_spelling_issues
FROM (SELECT assignee, count(*) AS issues FROM clean_issues GROUP BY assignee)
WHERE trim(assignee, ' ') <> ''
WINDOW spellings AS (PARTITION BY lower(trim(assignee, ' ')) ORDER BY issues DESC, assignee)
QUALIFY assignee <> usual_spelling
