-- Staged feedback in two states: 'before' and 'after' its feed is taken in.
-- uses: feedback_versions
SELECT state, _row AS feedback_row_id, feedback_id, customer_id, product_id, rating,
       rating_category, comment, has_comment, feedback_date, _synced AS synced_at
FROM (SELECT 'before' AS state, * FROM feedback_versions WHERE stored
      UNION ALL SELECT 'after', * FROM feedback_versions WHERE winner)
WHERE _deleted IS NOT TRUE
