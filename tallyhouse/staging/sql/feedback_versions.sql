-- Every stored or delivered version of a feedback row, once, with its cleaned values.
-- `stored` marks the raw table's rows, and `winner` each row's newest version.
SELECT * REPLACE (nullif(trim(comment, ' '), '') AS comment),
       coalesce(['Negative', 'Neutral', 'Positive'][sign(rating::BIGINT - 3) + 2], 'Unknown0')
           AS rating_category,
       coalesce(regexp_matches(comment, '[^ ]'), false) AS has_comment,
       _seq IS NULL AS stored,
       row_number() OVER (PARTITION BY _row ORDER BY _synced DESC, _seq DESC NULLS LAST) = 1
           AS winner
FROM (FROM user_feedback UNION BY NAME FROM feedback_changes)
