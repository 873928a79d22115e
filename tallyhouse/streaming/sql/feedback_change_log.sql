-- Each delivery of the feedback feed, cleaned.
-- uses: feedback_versions
SELECT _seq AS change_seq, _row AS feedback_row_id, customer_id, product_id, rating,
       rating_category, comment, has_comment, feedback_date, _deleted IS TRUE AS is_tombstone,
       _synced AS synced_at
FROM feedback_versions
WHERE NOT stored
